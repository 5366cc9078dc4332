"""Joins for merging overlapping sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, struct

from reelmill.operators.columns import named
from reelmill.operators.skew import HotKeys, join_skewed


def join_inner_suffixed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str],
    *,
    null_safe: bool = False,
    spread_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner join two DataFrames, adding ``suffixes`` to the non-key columns that appear in both.

    Duplicate join keys fan out rows, and null keys match each other only if ``null_safe``. Pass the side
    that may be skewed first; see ``SaltedRows`` for ``spread_by`` and ``hot``.
    """
    overlapping_cols = {name.lower() for name in df.columns} & {
        name.lower() for name in lookup_df.columns
    }
    overlapping_cols -= {key.lower() for key in keys}

    def add_suffix(side: DataFrame, suffix: str) -> DataFrame:
        return side.toDF(
            *(
                name + suffix if name.lower() in overlapping_cols else name
                for name in side.columns
            )
        )

    df, lookup_df = add_suffix(df, suffixes[0]), add_suffix(lookup_df, suffixes[1])
    if not null_safe:
        return join_skewed(df, lookup_df, keys, spread_by=spread_by, hot=hot)
    # Wrap the join keys in a struct, because struct equality treats null fields as equal.
    df, lookup_df = (side.withColumn("_key", struct(*keys)) for side in (df, lookup_df))
    return join_skewed(
        df, lookup_df.drop(*keys), ["_key"], spread_by=spread_by, hot=hot
    ).drop("_key")


def join_left_aggregate(
    df: DataFrame,
    counts_df: DataFrame,
    key: str,
    counts_key: str,
    *,
    spread_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join per-key counts onto ``df``, filling missing counts with 0. Existing nulls in ``df`` are preserved."""
    count_cols = [name for name in counts_df.columns if name != counts_key]
    lookup_df = counts_df.withColumnRenamed(counts_key, key)
    joined = join_skewed(df, lookup_df, [key], "left", spread_by=spread_by, hot=hot)
    filled_counts = [coalesce(named(name), lit(0)).alias(name) for name in count_cols]
    return joined.select(*map(named, df.columns), *filled_counts)
