"""Replicate source tables into the store based on the registry and the data dictionary."""
