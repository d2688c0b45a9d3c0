"""Data ingestion: Parquet tables, databases, validated snapshots and SQL file reports."""
