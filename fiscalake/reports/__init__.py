"""Budget office reports built on the star schema and staging tables."""
