"""Structured Streaming jobs: incremental ingest, late-data deduplication, hourly windows."""
