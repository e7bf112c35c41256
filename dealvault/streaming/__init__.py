"""Structured Streaming jobs: the change topic, feed ingestion and running counts."""
