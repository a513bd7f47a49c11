"""Structured Streaming versions of the counting and insert jobs."""
