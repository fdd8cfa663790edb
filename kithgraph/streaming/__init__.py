"""Structured Streaming jobs that incrementally update published tables from Parquet file feeds."""
