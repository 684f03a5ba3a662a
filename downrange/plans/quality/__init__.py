"""Data quality checks for incoming records and stored tables."""
