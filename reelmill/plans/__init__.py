"""Film data pipelines, with one package per subject area.

In each package, ``queries`` runs the pipelines on a data directory, ``sql`` holds the equivalent DuckDB
queries that the tests use as a reference, and the remaining modules contain the DataFrame transformations.
"""
