"""Structured Streaming jobs over the punch feed."""
