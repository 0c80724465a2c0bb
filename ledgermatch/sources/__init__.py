"""Readers and writers for Parquet tables, CSV files, scratch storage and persisted state."""
