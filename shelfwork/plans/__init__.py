"""Query plans over the source tables, shared by multiple jobs."""
