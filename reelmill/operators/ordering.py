"""Row numbering, running totals, slicing and sampling, without sorting a table or a group in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelmill.operators.columns import named
from reelmill.workspace import materialize

# Slices that end within this many rows use a top-k query; larger offsets require numbering all keys.
TOP_K_ROWS = 10_000
# Each top-k task returns its own top keys to the driver, so the task count must not grow with the table.
TOP_K_TASKS = 1_000


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def _lookup_by_partition_id(values: Sequence[int]) -> Column:
    """Index ``values`` by partition ID. Encoding them as JSON sends any number of them to the JVM in one call."""
    return from_json(lit(json.dumps(values)), "array<bigint>")[col("_block._range")]


def _range_partition_into_blocks(
    df: DataFrame, order: Sequence[str | Column], weight: Column, by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, splitting each group into at most one ``_block`` per partition.

    ``_serial`` is consecutive within a block, starting at ``_first``. ``_offset`` is the total weight of the
    group's preceding blocks, and ``_total`` is the total weight of the group.
    """
    helper_cols = {
        "_block": struct(*by, spark_partition_id().alias("_range")),
        "_serial": monotonically_increasing_id(),
        "_weight": weight.cast("bigint"),
    }
    # Range boundaries are sampled, so materialize to give both downstream steps the same partitioning.
    blocks = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(helper_cols)
    )
    sizes = blocks.groupBy("_block").agg(
        F.sum("_weight").alias("_size"), F.min("_serial").alias("_first")
    )
    if by:
        group_window = Window.partitionBy(*(col("_block")[name] for name in by))
        offset = _exclusive_running_sum(
            col("_size"), group_window.orderBy("_block._range")
        )
        offsets = sizes.select(
            "_block",
            "_first",
            offset.alias("_offset"),
            F.sum("_size").over(group_window).alias("_total"),
        )
        return blocks.join(offsets, "_block")

    partition_stats = {
        row["_block"]["_range"]: (row["_size"], row["_first"])
        for row in sizes.collect()
    }
    weights, first_ids = zip(
        *(
            partition_stats.get(partition_id, (0, 0))
            for partition_id in range(max(partition_stats, default=0) + 1)
        )
    )
    offsets = list(accumulate(weights, initial=0))
    total = lit(offsets[-1]).cast("bigint")
    return blocks.withColumns(
        {
            "_first": _lookup_by_partition_id(first_ids),
            "_offset": _lookup_by_partition_id(offsets),
            "_total": total,
        }
    )


def _apply_block_offsets(
    blocks: DataFrame,
    columns: Sequence[str],
    within: Column,
    name: str,
    total: str | None,
) -> DataFrame:
    total_cols = [col("_total").alias(total)] if total else []
    return blocks.select(
        *map(named, columns), (col("_offset") + within).alias(name), *total_cols
    )


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group, and optionally the group size.

    The rows are shuffled once, and a large group is distributed across many tasks. ``order`` must have no
    ties within a group.
    """
    blocks = _range_partition_into_blocks(df, order, lit(1), by)
    return _apply_block_offsets(
        blocks, df.columns, col("_serial") - col("_first"), name, total
    )


def with_running_total(
    df: DataFrame,
    order: Sequence[str | Column],
    weight: Column,
    name: str,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Like ``with_position``, but sum an integer weight over the preceding rows instead of counting them."""
    within = _exclusive_running_sum(
        col("_weight"), Window.partitionBy("_block").orderBy("_serial")
    )
    return _apply_block_offsets(
        _range_partition_into_blocks(df, order, weight, by),
        df.columns,
        within,
        name,
        total,
    )


def _collect_top_keys(
    df: DataFrame, key: str, order: Sequence[str | Column], stop: int, start: int = 0
) -> list:
    top_keys = df.select(key).coalesce(TOP_K_TASKS).orderBy(*order).limit(stop)
    return [row[0] for row in top_keys.offset(start).collect()]


def _fetch_rows_by_key(
    df: DataFrame, key: str, key_values: Sequence, first_position: int
) -> DataFrame:
    """Return the rows for an ordered list of keys, with their ``position``.

    The filter is pushed down to the scan, so only these rows are read in full.
    """
    key_array = lit(list(key_values)).cast(
        f"array<{df.schema[key].dataType.simpleString()}>"
    )
    position = array_position(key_array, col(key)) + (first_position - 1)
    return df.filter(col(key).isin(*key_values)).select(position.alias("position"), "*")


def slice_rows(df: DataFrame, key: str, start: int, stop: int) -> DataFrame:
    """Return the rows whose zero-based ``position`` by a unique key is in ``[start, stop)``."""
    if stop <= TOP_K_ROWS:
        return _fetch_rows_by_key(
            df, key, _collect_top_keys(df, key, [key], stop, start), start
        )
    slice_keys = with_position(df.select(key), [key]).filter(
        col("position").between(start, stop - 1)
    )
    return df.join(slice_keys, key).select("position", *df.columns)


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by a unique key, with their ``position``."""
    return slice_rows(df, key, 0, n)


def tail_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows by a unique key, with their ``position`` counted from the start."""
    n_rows = df.count()
    start = max(n_rows - n, 0)
    if n > TOP_K_ROWS:
        return slice_rows(df, key, start, n_rows)
    return _fetch_rows_by_key(
        df, key, _collect_top_keys(df, key, [desc(key)], n)[::-1], start
    )


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, using a seeded hash of a unique key.

    The sample is deterministic for a given seed and set of keys, regardless of the table's physical layout.
    """
    order = [xxhash64(lit(seed), key), key]
    if n <= TOP_K_ROWS:
        return df.filter(col(key).isin(_collect_top_keys(df, key, order, n)))
    sampled_keys = with_position(df.select(key), order).filter(col("position") < n)
    return df.join(sampled_keys, key, "left_semi").select(*df.columns)
