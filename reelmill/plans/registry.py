"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECTS = ("profiling", "wiki", "catalog", "movies", "ratings", "people", "learning")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each subject's ``queries`` module. Each takes a session and a data directory."""
    queries = {}
    for subject in SUBJECTS:
        module = import_module(f"reelmill.plans.{subject}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries
