"""Structured Streaming jobs: ingest, the live feed and running aggregates."""
