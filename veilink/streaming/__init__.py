"""Structured Streaming jobs over owner A's change feed."""
