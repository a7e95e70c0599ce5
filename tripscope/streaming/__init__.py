"""Structured Streaming jobs: the deduplicating, range-gated trip ingest."""
