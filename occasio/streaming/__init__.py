"""Structured Streaming jobs: review ingestion and continuously updated aggregates."""
