"""Data quality checks for the source data and the marts built from it."""
