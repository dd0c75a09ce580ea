"""Reading, ingesting, validating and updating the source tables."""
