"""DataFrame-in, DataFrame-out operators built from Spark's own expressions."""
