"""Structured Streaming jobs: continuous bronze landing, live gold and quality monitoring."""
