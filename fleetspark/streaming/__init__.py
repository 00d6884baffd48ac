"""Structured Streaming jobs: incremental ingest of feed pages and route summaries."""
