"""Table specs and the transformations from raw records to staging tables."""
