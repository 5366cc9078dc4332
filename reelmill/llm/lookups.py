"""Joins against lookup tables of known size: broadcast up to a row limit, otherwise shuffle with hot keys salted."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, call_function, col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.operators.skew import join_skewed
from reelmill.workspace import materialize_with_metrics

# Lookup tables hold numbers, digests and file names, so this many rows take at most tens of megabytes.
BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class CountedTable:
    """A DataFrame and an upper bound on its row count."""

    rows: DataFrame
    n_rows: int


def materialize_with_count(rows: DataFrame) -> CountedTable:
    """Materialize a DataFrame to shared storage, counting its rows during the write."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return CountedTable(materialized_df, metrics["n_rows"])


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> CountedTable:
    """Create a table from rows computed on the driver, such as a plan or a file list."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = (
        pa.table([list(column) for column in zip(*rows)], schema=arrow_schema)
        if rows
        else arrow_schema.empty_table()
    )
    return CountedTable(spark.createDataFrame(table), len(rows))


def join_lookup(
    rows: DataFrame, lookup: CountedTable, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be arbitrarily skewed, to a lookup table with few rows per key."""
    if lookup.n_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup.rows), list(keys), how)
    return join_skewed(rows, lookup.rows, keys, how)


def join_ranges(
    rows: DataFrame, point: Column, ranges: Sequence[tuple], schema: str
) -> DataFrame:
    """Join each row to the range that has the same key and contains its ``point``.

    Each range is a tuple starting with the key, ``range_start`` and an exclusive ``range_stop``. A key's ranges must
    be contiguous from 0. Their span is split into as many equal-width bins (strides) as there are ranges, and the bin
    is added to the join key, so a row is compared with two ranges on average regardless of how many its key has.
    """
    spark = rows.sparkSession
    key_field = StructType.fromDDL(schema)[0]
    counts, extents = Counter(), Counter()
    for key, start, stop, *_ in ranges:
        counts[key] += 1
        extents[key] += stop - start
    strides = {key: extents[key] // counts[key] + 1 for key in counts}
    binned_ranges = [
        (key, start, stop, *rest, stride_no)
        for key, start, stop, *rest in ranges
        for stride_no in range(start // strides[key], (stop - 1) // strides[key] + 1)
    ]
    stride_lookup = create_local_table(
        spark,
        list(strides.items()),
        f"{key_field.name} {key_field.dataType.simpleString()}, stride bigint",
    )
    binned_df = join_lookup(rows, stride_lookup, [key_field.name]).withColumn(
        "stride_no", call_function("div", point, col("stride"))
    )
    joined_df = join_lookup(
        binned_df,
        create_local_table(spark, binned_ranges, f"{schema}, stride_no bigint"),
        [key_field.name, "stride_no"],
    )
    return joined_df.where(
        (point >= col("range_start")) & (point < col("range_stop"))
    ).drop("stride", "stride_no")
