"""Structured Streaming jobs: counts, response times, feed state and export ingest."""
