"""DataFrame operators not built into Spark, designed to handle heavily skewed keys."""
