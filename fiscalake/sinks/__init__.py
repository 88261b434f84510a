"""Data sinks: Parquet tables with atomic commits, bulk-load CSV files and databases."""
