"""Structured Streaming jobs: delivery ingest and running monthly revenue."""
