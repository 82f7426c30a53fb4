"""Structured Streaming jobs over catalog rows arriving as files."""
