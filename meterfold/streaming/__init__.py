"""Structured Streaming versions of the cleaning and usage jobs."""
