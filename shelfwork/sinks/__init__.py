"""Sinks that write tables and export files atomically."""
