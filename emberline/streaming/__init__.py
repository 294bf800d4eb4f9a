"""Continuous ingest of the incident feed and continuously maintained
aggregates, on Structured Streaming."""
