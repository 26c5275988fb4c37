"""Structured Streaming jobs over the rate feed."""
