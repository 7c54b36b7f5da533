"""Structured Streaming jobs: running load summaries and landing-zone ingest."""
