"""Data sources: dBase files, Parquet extracts, bulk-load CSV files, databases and SQL."""
