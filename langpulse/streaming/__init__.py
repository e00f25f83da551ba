"""Structured Streaming versions of the cleaning and metric jobs."""
