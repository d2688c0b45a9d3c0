"""Structured Streaming versions of the jobs, for source tables that arrive incrementally."""
