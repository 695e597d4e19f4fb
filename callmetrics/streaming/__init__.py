"""Structured Streaming jobs over call files as they land."""
