"""Sessionization: merge nearby time intervals into sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor


def merge_intervals(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    The output has the same shape as the input, so sessions can be merged incrementally with new events.
    Intervals that start in the same time bucket of width ``max_gap`` always share a session and are
    pre-aggregated. The window then processes at most one row per bucket, however many events a key has.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    buckets = df.groupBy(key, floor(col(start_col) / max_gap).alias("_slot")).agg(
        *agg_exprs
    )
    window = Window.partitionBy(key).orderBy("_slot")
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = buckets.withColumn(
        "_opens", col(start_col) > previous_max_end + max_gap
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_session_ids = with_start_flags.withColumn(
        "_session", count_if("_opens").over(cumulative_window)
    )
    return with_session_ids.groupBy(key, "_session").agg(*agg_exprs).drop("_session")
