"""Readers for JSON and CSV files and for the raw Parquet tables."""
