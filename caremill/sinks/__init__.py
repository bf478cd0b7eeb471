"""Sinks with atomic writes: Parquet directories and databases."""
