"""Structured Streaming jobs: responses and observations as they land."""
