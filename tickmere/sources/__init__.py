"""Data sources and sinks: tables, files, web pages and the vendor API."""
