"""Test helpers for building small inputs, running SQL in DuckDB, and comparing results."""

import contextlib
import io
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the raw Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                source = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.9e}"))
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    return (2, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of rows are equal, ignoring row order and floating-point rounding."""

    def floats_last_key(row):
        return [
            _sort_key(value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    def row_sort_key(row):
        return [isinstance(value, float) for value in row], floats_last_key(row)

    actual, expected = (
        sorted(map(tuple, rows), key=row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the result of a DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def run_concurrently(
    build_query: Callable[[str], DataFrame], names: Iterable[str]
) -> dict[str, Future]:
    """Run small queries in a thread pool and return futures by name. Errors are raised by ``Future.result()``."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda name: build_query(name).toArrow(), name)
            for name in names
        }


def get_selected_params(request, parameter: str = "name") -> list[str]:
    """Return the distinct values of a parameter across the selected tests in the requesting module."""
    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return sorted({item.callspec.params[parameter] for item in items})


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and collect the results."""
    df = spark.range(1, numPartitions=1).select(
        explode(lit(values).cast(f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame held in the JVM, so reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextlib.contextmanager
def counted_rows(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the rows ``read`` and ``shuffled`` by the block's stages. Populated from task metrics on exit."""
    context = spark.sparkContext._jsc.sc()
    counts = SimpleNamespace(read=0, shuffled=0)
    first_job_id = context.dagScheduler().numTotalJobs()
    yield counts
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = context.statusStore().lastStageAttempt(stage_id)
        counts.read += stage.inputRecords()
        counts.shuffled += stage.shuffleWriteRecords()
