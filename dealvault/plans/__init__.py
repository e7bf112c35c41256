"""End-to-end jobs: backfill, change feed, landing and vault build."""
