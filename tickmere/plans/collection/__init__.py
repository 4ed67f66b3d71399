"""Vendor feed ingestion and monitoring jobs."""
