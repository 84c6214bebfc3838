"""Structured Streaming jobs: file ingestion and continuous order checks."""
