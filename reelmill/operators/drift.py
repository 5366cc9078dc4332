"""Exact per-column distribution drift metrics between stored and incoming data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    rint,
    try_divide,
    unix_date,
    when,
)

from reelmill.operators.columns import unpivot_cases
from reelmill.operators.ordering import with_running_total
from reelmill.workspace import materialize

# Each value is unpivoted into the column whose type preserves its precision and sort order.
_VALUE_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
# Proportions are summed as fixed-point integers at this scale, so results do not depend on summation order.
_PROPORTION_SCALE = 2**61


def _value_columns(name: str, data_type: str) -> dict[str, Column]:
    value = col(name)
    if data_type in ("float", "double"):
        typed_value = {"real": when(~isnan(value), value)}
    elif data_type == "string":
        typed_value = {"text": value}
    else:
        typed_value = {"whole": unix_date(value) if data_type == "date" else value}
    return {
        column: typed_value.get(column, lit(None)).cast(sql_type)
        for column, sql_type in _VALUE_TYPES.items()
    }


def compute_column_drift(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    ordered_cols: Sequence[str],
    nominal_cols: Sequence[str],
) -> DataFrame:
    """Return, per ``column_name``, each side's row and null counts and the ``distance`` between their distributions.

    Uses the Kolmogorov-Smirnov distance for ``ordered_cols`` and the total variation distance for ``nominal_cols``.
    Both range from 0 to 1 and are null if either side has no non-null values. NaN counts as null. Each side is
    scanned once and aggregated to value counts.
    """
    names = [*ordered_cols, *nominal_cols]
    dtypes = dict(stored_df.dtypes)
    sides = {"stored": stored_df, "delivered": incoming_df}
    cases = {name: _value_columns(name, dtypes[name]) for name in names}
    unpivot_expr = unpivot_cases("column_name", cases)
    stored_values, incoming_values = (
        df.select(lit(side).alias("side"), unpivot_expr) for side, df in sides.items()
    )
    count_exprs = [count_if(col("side") == side).alias(side) for side in sides]
    counts = materialize(
        stored_values.union(incoming_values)
        .groupBy("column_name", *_VALUE_TYPES)
        .agg(*count_exprs)
    )

    is_null = least(*map(isnull, _VALUE_TYPES))
    metrics = {f"n_{side}": F.sum(side) for side in sides}
    metrics |= {
        f"nulls_{side}": F.sum(when(is_null, col(side)).otherwise(0)) for side in sides
    }
    totals = dict.fromkeys(names, dict.fromkeys(metrics, 0))
    for name, *sums in counts.groupBy("column_name").agg(*metrics.values()).collect():
        totals[name] = dict(zip(metrics, sums))

    def get_total(metric: str) -> Column:
        by_name = map_from_arrays(
            lit(names), lit([totals[name][metric] for name in names])
        )
        return by_name[col("column_name")].cast("bigint").alias(metric)

    stored_freq, incoming_freq = (
        try_divide(side, get_total(f"n_{side}") - get_total(f"nulls_{side}"))
        for side in sides
    )
    diffs = counts.filter(~is_null).withColumn(
        "gap", rint((stored_freq - incoming_freq) * _PROPORTION_SCALE).cast("bigint")
    )
    ordered_diffs = diffs.filter(
        col("column_name").isin(*ordered_cols) & isnotnull("gap")
    )
    cdf_diffs = with_running_total(
        ordered_diffs, list(_VALUE_TYPES), col("gap"), "gap_below", by=["column_name"]
    )
    ks_distances = cdf_diffs.groupBy("column_name").agg(
        F.max(F.abs(col("gap_below") + col("gap"))).alias("units")
    )
    tv_distances = (
        diffs.filter(col("column_name").isin(*nominal_cols))
        .groupBy("column_name")
        .agg(F.sum(F.abs("gap")) / 2)
    )
    null_defaults = stored_df.sparkSession.range(1).select(
        explode(lit(names)), lit(None)
    )
    distances = (
        ks_distances.union(tv_distances)
        .union(null_defaults)
        .groupBy("column_name")
        .agg(F.max("units").alias("units"))
    )
    return distances.select(
        "column_name",
        *map(get_total, metrics),
        (col("units") / _PROPORTION_SCALE).alias("distance"),
    )
