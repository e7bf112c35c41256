"""Readers for the source tables and the rule sheets, and the table sinks."""
