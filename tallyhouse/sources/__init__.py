"""Readers and writers for Parquet tables, CSV files, HTML pages and shared storage."""
