"""Land feeds as CSV files, validate them and load them into tables."""
