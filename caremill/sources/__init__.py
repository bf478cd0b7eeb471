"""Schemas of the raw inputs, and readers for CSV, Excel and Parquet deliveries."""
