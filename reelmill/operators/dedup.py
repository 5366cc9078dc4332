"""Deduplication and top-N selection per key.

Spark plans a bounded ``row_number`` as a window group limit on both sides of the shuffle. Each input
partition therefore shuffles at most ``n`` rows per key, however skewed the key is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null keys form one group."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")
