"""Structured Streaming jobs: ingest, quarantine and stateful event streams."""
