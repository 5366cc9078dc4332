"""Let-bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``body``. Spark skips subexpression elimination in higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]
