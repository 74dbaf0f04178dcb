"""Structured Streaming versions of the raw landing and of a silver dimension."""
