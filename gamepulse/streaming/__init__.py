"""Structured Streaming jobs: monthly post ingestion and continuously updated reports."""
