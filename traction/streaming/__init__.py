"""Structured Streaming jobs over arriving run documents."""
