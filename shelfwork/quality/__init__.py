"""Data quality checks that help explain report contents."""
