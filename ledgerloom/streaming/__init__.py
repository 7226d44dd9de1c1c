"""Structured Streaming forms of the landing and balance jobs."""
