"""Data profiling for the raw tables: previews, fill rates and distributions."""
