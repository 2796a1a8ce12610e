"""Structured Streaming jobs over the landing folder of feed rows."""
