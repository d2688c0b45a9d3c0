"""Per-library holdings data for export to book suppliers."""
