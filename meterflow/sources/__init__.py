"""Readers and writers for Parquet files, versioned tables and databases."""
