"""Salted joins for skewed data, where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A lookup
side that was just aggregated or deduplicated by the join key does not, so hot keys are salted instead.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmill.workspace import materialize_with_metrics

# Minimum row count for a hot key. Any key outside the top 1,000 holds less than 0.1% of the table,
# which is roughly the size of one salt bucket for a key that holds a third of the table.
HOT_ROWS = 5_000
MAX_HOT_KEYS = 1_000
SALTS = 256
# A task can aggregate and sort this many narrow rows in a few hundred megabytes.
ROWS_PER_TASK = 2_000_000
# Broadcast lookups of up to this many narrow numeric rows to avoid shuffling a much larger table.
BROADCAST_ROWS = 2_000_000

HotKeys = list[int]


def estimate_num_partitions(df: DataFrame, n_rows: int) -> int:
    """Return a partition count for ``n_rows``. Spark sizes partitions by shuffle bytes, which ignores later fan-out."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK)
    )


def can_broadcast(n_rows: int) -> bool:
    """Return whether a narrow lookup table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= BROADCAST_ROWS


def _fits_one_task(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, in which case skew is harmless."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def prefilter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows with no match in ``other`` ahead of a join, if its keys are small enough to broadcast.

    Otherwise return ``df`` unchanged, since the semi join would repeat the scan and shuffle of the join itself.
    """
    other_keys = other.select(*keys)
    return (
        df.join(other_keys, list(keys), "left_semi")
        if _fits_one_task(other_keys)
        else df
    )


def _collect_top_key_hashes(df: DataFrame, key: Column, size: Column) -> HotKeys:
    key_sizes = df.withColumn("_key", key).groupBy("_key").agg(size.alias("size"))
    top_keys = (
        key_sizes.filter(col("size") >= HOT_ROWS)
        .orderBy(desc("size"), "_key")
        .limit(MAX_HOT_KEYS)
    )
    return [row[0] for row in top_keys.collect()]


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> HotKeys:
    """Find hot key hashes in one pass over the key columns. The result applies to joins on any of ``key_sets``."""
    hashes = explode(array(*(xxhash64(*keys) for keys in key_sets)))
    return [] if _fits_one_task(df) else _collect_top_key_hashes(df, hashes, count("*"))


def materialize_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> tuple[DataFrame, HotKeys]:
    """Materialize a per-key aggregate and derive the hot keys of its input from ``count_col``."""
    counts, metrics = materialize_with_metrics(counts, largest=F.max(count_col))
    has_hot_keys = (metrics["largest"] or 0) >= HOT_ROWS
    return counts, (
        _collect_top_key_hashes(counts, xxhash64(*keys), F.sum(count_col))
        if has_hot_keys
        else []
    )


class SaltedRows:
    """The large side of a join, with each hot key's rows distributed across salt buckets.

    The salt is a hash of the ``spread_by`` columns, which should vary within a key. If none are given,
    it is derived from the source partition id. Pass ``hot`` to skip the scan that detects hot keys.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str] = (),
        hot: HotKeys | None = None,
    ):
        self._keys = list(keys)
        hot = find_hot_keys(df, keys) if hot is None else hot
        self._is_hot = xxhash64(*keys).isin(hot)
        self._salt = ["_salt"] if hot else []
        salt = pmod(
            F.hash(*spread_by) if spread_by else spark_partition_id(), lit(SALTS)
        )
        self._rows = (
            df.withColumn("_salt", when(self._is_hot, salt).otherwise(0)) if hot else df
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_salt")

    def gathered(self, n_rows: int) -> tuple[DataFrame, list[str]]:
        """Repartition by key and salt for an expected ``n_rows``, returning the DataFrame and its partition columns.

        Aggregations and windows whose keys include those columns need no further shuffle.
        """
        keys = self._keys + self._salt
        return (
            self._rows.repartition(estimate_num_partitions(self._rows, n_rows), *keys),
            keys,
        )

    def join(
        self, lookup: DataFrame, how: str = "inner", n_rows: int | None = None
    ) -> DataFrame:
        """Join to a lookup with few rows per key. The result equals an unsalted inner, left, semi or anti join.

        For a join with high fan-out, pass the expected output size as ``n_rows`` to set the partition count.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A salted {how} join would repeat rows of the lookup")
        if self._salt:
            if (
                lookup.select(*self._keys).dtypes
                != self._rows.select(*self._keys).dtypes
            ):
                raise TypeError(
                    f"The keys {self._keys} must have the same types on both sides"
                )
            max_salt = when(self._is_hot, SALTS - 1).otherwise(0)
            lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        df = self._rows if n_rows is None else self.gathered(n_rows)[0]
        return df.join(lookup, self._keys + self._salt, how).drop("_salt")

    @contextmanager
    def held_in_place(self) -> Iterator[None]:
        """Cache a large input partitioned and sorted by join key, so that repeated joins shuffle only the lookups."""
        uncached = self._rows
        keys = self._keys + self._salt
        if _fits_one_task(uncached):
            yield
            return
        self._rows = uncached.repartition(*keys).sortWithinPartitions(*keys).persist()
        try:
            yield
        finally:
            self._rows.unpersist()
            self._rows = uncached


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a single salted join to a lookup, spreading each hot key over many tasks. See ``SaltedRows``."""
    return SaltedRows(df, keys, spread_by, hot).join(lookup, how)
