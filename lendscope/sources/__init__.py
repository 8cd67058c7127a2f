"""Readers for loaded Parquet tables, saved JSON responses and CSV objects."""
