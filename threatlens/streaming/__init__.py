"""Structured Streaming jobs over the raw log topic."""
