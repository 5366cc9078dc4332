"""Exact summary statistics and 1D and 2D histograms of numeric columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from reelmill.functions.casts import is_finite
from reelmill.operators.columns import named, unpivot_cases
from reelmill.operators.ordering import with_running_total
from reelmill.workspace import materialize


def quantile(value: Column, position: Column, total: Column, fraction: float) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile, given each value's sorted position.

    A row may represent a run of equal values starting at ``position``. Spark's ``percentile``
    gives the same result, but holds all distinct values of a group in the memory of one task.
    """
    target_position = (total - 1) * fraction
    lower = F.max(when(position <= floor(target_position), value))
    upper = F.max(when(position <= ceil(target_position), value))
    return lower + (upper - lower) * F.max(target_position - floor(target_position))


def _select_finite_values(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_finite(named(column))).select(
        named(column).cast("double").alias("value")
    )


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Summarize a column's finite values in one row: count, mean, sample stddev, min, max and exact quartiles."""
    value, n = col("value"), col("n")
    counts = (
        _select_finite_values(df, column).groupBy("value").agg(count("*").alias("n"))
    )
    ranked = with_running_total(counts, ["value"], n, "position", total="total")
    mean = F.sum(value * n) / F.sum(n)
    centred = ranked.withColumn("deviation", value - ranked.agg(mean).first()[0])
    quartiles = [
        quantile(value, col("position"), col("total"), percent / 100).alias(
            f"p{percent}"
        )
        for percent in (25, 50, 75)
    ]
    return centred.agg(
        coalesce(F.sum(n), lit(0)).alias("n"),
        mean.alias("mean"),
        sqrt(try_divide(F.sum(n * col("deviation") ** 2), F.sum(n) - 1)).alias("std"),
        F.min(value).alias(f"min_{column}"),
        *quartiles,
        F.max(value).alias(f"max_{column}"),
    )


def _bin_number(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the 1-based bin number, or the middle bin if ``low`` equals ``high``.

    Bins include their lower edge, and the last bin also includes its upper edge.
    """
    bin_number = least(floor(bins * (value - low) / (high - low)) + 1, lit(bins))
    return when(low == high, bins // 2 + 1).otherwise(bin_number).cast("int")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count a column's finite values in equal-width bins over their range, including empty bins.

    A constant column gets a range of width 1 centred on its value. A column with no finite values yields no rows.
    """
    values = _select_finite_values(df, column)
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is not None and low == high:
        first_edge, range_width = low - 0.5, 1.0
    else:
        first_edge = low or 0.0
        range_width = (high or 0.0) - (low or 0.0)
    bounds = [lit(bound).cast("double") for bound in (low, high)]
    binned = values.select(
        _bin_number(col("value"), *bounds, bins).alias("bin"), lit(1).alias("n")
    )
    all_bins = df.sparkSession.range(1, 1 if low is None else bins + 1, numPartitions=1)
    grouped = binned.union(all_bins.select(col("id").cast("int"), lit(0))).groupBy(
        "bin"
    )
    return grouped.agg(
        (first_edge + (col("bin") - 1) * range_width / bins).alias("lower_edge"),
        (first_edge + col("bin") * range_width / bins).alias("upper_edge"),
        F.sum("n").alias("n"),
    )


def build_2d_histograms(
    df: DataFrame, measures: Mapping[str, tuple[Column, Column]], bins: int = 10
) -> DataFrame:
    """Bin scatter plot data, returning the point count ``n`` per ``measure``, ``x_bin`` and ``y_bin``.

    Each axis has equal-width bins over its own range. Points with a null or non-finite coordinate are dropped.
    """
    cases = {
        name: {"x": x.cast("double"), "y": y.cast("double")}
        for name, (x, y) in measures.items()
    }
    points = df.select(unpivot_cases("measure", cases))
    points = materialize(points.filter(is_finite(col("x")) & is_finite(col("y"))))
    ranges = points.groupBy("measure").agg(
        *(F.min(axis).alias(f"{axis}_low") for axis in "xy"),
        *(F.max(axis).alias(f"{axis}_high") for axis in "xy"),
    )
    bin_cols = [
        _bin_number(col(axis), col(f"{axis}_low"), col(f"{axis}_high"), bins).alias(
            f"{axis}_bin"
        )
        for axis in "xy"
    ]
    # Safe to broadcast: ``ranges`` has at most one row per entry of ``measures``.
    return (
        points.join(broadcast(ranges), "measure")
        .groupBy("measure", *bin_cols)
        .agg(count("*").alias("n"))
    )
