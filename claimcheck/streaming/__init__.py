"""Structured Streaming versions of the cleaning, scoring and rollups."""
