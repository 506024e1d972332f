"""Pre- and post-load data quality checks and profiles. Each takes tables keyed by name."""
