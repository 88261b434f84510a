"""Domain-independent DataFrame operators: filters, projections, aggregations and graph algorithms."""
