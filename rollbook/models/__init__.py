"""Models trained on the replicated historical data."""
