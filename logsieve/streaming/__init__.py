"""Structured Streaming jobs: topic ingest with its sinks, and landing folders."""
