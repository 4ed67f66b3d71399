"""Data quality checks for invalid, missing and redundant data in the raw tables."""
