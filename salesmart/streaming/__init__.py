"""Structured Streaming jobs over purchases arriving as files."""
