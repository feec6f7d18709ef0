"""Restartable Structured Streaming jobs over arriving submission files."""
