"""DataFrame-in, DataFrame-out operators, grouped by the data they serve."""
