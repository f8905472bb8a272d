"""Structured Streaming jobs over landed sheet files."""
