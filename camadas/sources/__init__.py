"""Readers for the landed inputs: bronze Parquet tables and API responses."""
