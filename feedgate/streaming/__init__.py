"""Structured Streaming jobs over the staged feed as it grows."""
