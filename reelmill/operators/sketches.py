"""Approximate aggregations based on mergeable sketches of bounded size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmill.functions.casts import is_finite
from reelmill.operators.columns import named
from reelmill.operators.profiling import summarize

# 2**14 registers give a standard error of 0.8% in a distinct count.
HLL_LG_CONFIG_K = 14
# Per-partition sketches are first merged into this many groups, so that no single task receives them all.
NUM_MERGE_GROUPS = 100
# Spark merges all quantile summaries in a single task, so cap the number of partitions that build one.
MAX_QUANTILE_SUMMARIES = 20_000


def _merge_group() -> Column:
    return (spark_partition_id() % NUM_MERGE_GROUPS).alias("_merge_group")


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type, including empty strings and NaN, into a HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch_col: str, count_col: str) -> Column:
    """Merge sketches into an approximate distinct count, capped at the exact number of values."""
    estimate = hll_sketch_estimate(hll_union_agg(sketch_col))
    return least(estimate, coalesce(F.sum(count_col), lit(0)))


def approx_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    indexed_columns = list(enumerate(rows.columns))
    partial_sketches = rows.groupBy(_merge_group()).agg(
        *(
            distinct_sketch(named(name)).alias(f"sketch_{i}")
            for i, name in indexed_columns
        ),
        *(count(named(name)).alias(f"n_{i}") for i, name in indexed_columns),
    )
    aggs = {
        name: {
            "n_filled": coalesce(F.sum(f"n_{i}"), lit(0)),
            "approx_distinct": estimate_distinct_count(f"sketch_{i}", f"n_{i}"),
        }
        for i, name in indexed_columns
    }
    return summarize(partial_sketches, "column_name", aggs)


def approx_quantiles(
    rows: DataFrame,
    measures: Mapping[str, Column],
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate a quantile for each ``measure`` and ``percent``, to within ``rank_error`` of the true rank.

    ``n`` is the exact number of finite values. A measure with no finite values produces no rows.
    """
    fractions = [percent / 100 for percent in percents]
    # Merging summaries loses some precision, so build each with half the requested error.
    accuracy = math.ceil(2 / rank_error)
    aggs = {}
    for name, measure in measures.items():
        value = when(is_finite(measure), measure.cast("double"))
        aggs[name] = {
            "n": count(value),
            "estimates": percentile_approx(value, fractions, accuracy),
        }
    summary = summarize(rows.coalesce(MAX_QUANTILE_SUMMARIES), "measure", aggs)
    return summary.select(
        "measure", "n", posexplode("estimates").alias("index", "estimate")
    ).select(
        "measure", lit(list(percents))[col("index")].alias("percent"), "n", "estimate"
    )


def approx_frequent_values(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find a column's heavy hitters in a single pass using a frequent-items sketch.

    Every value with at least ``min_share`` of the ``n_total`` non-null rows is reported, and none with
    less than half of that. The error in ``approx_n`` is at most ``min_share * n_total / 4``. These
    bounds are guaranteed regardless of row order.
    """
    # The sketch overestimates by at most 3.5 / capacity of the total.
    capacity = math.ceil(14 / min_share)
    values = rows.select(named(column).alias("value")).filter(col("value").isNotNull())
    partial_sketches = values.groupBy(_merge_group()).agg(
        expr(f"approx_top_k_accumulate(value, {capacity})").alias("sketch"),
        count("*").alias("n"),
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return merged.select(inline(top_k).alias(column, "approx_n"), "n_total").filter(
        col("approx_n") >= 0.75 * min_share * col("n_total")
    )
