"""Structured Streaming jobs over the retail tables."""
