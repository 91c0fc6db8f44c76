"""Structured Streaming versions of the row-level cleaning and the panel."""
