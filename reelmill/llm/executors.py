"""Helpers for running Python on executors: ship this package to them and process rows in small Arrow batches."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill import files
from reelmill.workspace import new_scratch_path

# Vectorized code needs tens of bytes of memory per byte of text, so Spark's default of 64 MB per batch is too large.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21

# One Arrow array, NumPy array or list for each field of a schema.
Columns = Sequence

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Make this package importable on executors, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, 'package')}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualified_uri(spark, path))
    _prepared_contexts.add(spark.sparkContext)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    prepare_executors(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches, producing one output batch per result."""
    build_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch, producing any number of rows."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, producing any number of rows. The caller must bound the group size."""
    build_batch = _make_batch_builder(df.sparkSession, schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([build_batch(func(group))])

    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF that returns a struct per value. Other columns stay in the JVM."""
    build_batch = _make_batch_builder(SparkSession.active(), schema)

    def apply(values: pa.Array) -> pa.Array:
        return build_batch(func(values)).to_struct_array()

    return arrow_udf(apply, schema)(column)
