"""Validation, aggregation, storage and analysis of the rating log."""
