"""Operators for semi-structured records stored in a ``record`` column of type ``MAP<STRING, VARIANT>``."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    schema_of_variant,
    when,
)

from reelmill.functions.cells import (
    as_list,
    to_comparison_key,
    has_value,
    kind_of,
    parse_json_as,
)
from reelmill.functions.records import RECORD_TYPE
from reelmill.operators.columns import (
    collect_column_keys,
    compute_once,
    is_dense,
    named,
    sanitize_column_names,
)
from reelmill.workspace import materialize_with_metrics


def parse_records(df: DataFrame, json_col: str) -> DataFrame:
    """Replace a JSON string column with ``record``, which is null unless the string is a single JSON object."""
    return compute_once(df, record=parse_json_as(col(json_col), RECORD_TYPE)).drop(
        json_col
    )


def explode_cells(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode records into one row per key, with ``keep_cols``, ``field`` and ``cell``."""
    return records.select(*keep_cols, explode("record").alias("field", "cell"))


def profile_keys(records: DataFrame, order: str) -> DataFrame:
    """Return one row per key with its record count, counts by value type and first occurrence.

    ``n_string``, ``n_list``, ``n_null`` and ``n_other`` sum to ``n_records``. ``n_bigint`` is the
    subset of ``n_other`` that are 64-bit integers.
    """
    kind = col("kind")
    cells = explode_cells(records, order).withColumn("kind", kind_of(col("cell")))
    return cells.groupBy("field").agg(
        count("*").alias("n_records"),
        count_if(kind == "string").alias("n_string"),
        count_if(kind == "list").alias("n_list"),
        count_if(kind == "null").alias("n_null"),
        count_if(~kind.isin("string", "list", "null")).alias("n_other"),
        count_if((kind == "number") & (schema_of_variant("cell") == "BIGINT")).alias(
            "n_bigint"
        ),
        F.min(order).alias(f"first_{order}"),
    )


def profile_key_density(records: DataFrame, order: str) -> tuple[DataFrame, DataFrame]:
    """Materialize the records and return them with a key profile that flags sufficiently dense keys as ``kept``.

    ``n_missing`` is the number of records, out of ``n_total``, in which the key is absent or null.
    """
    records, metrics = materialize_with_metrics(records, n=count("*"))
    n_total = lit(metrics["n"]).cast("bigint")
    n_missing = n_total - col("n_records") + col("n_null")
    density_columns = {
        "n_total": n_total,
        "n_missing": n_missing,
        "kept": is_dense(n_missing, n_total),
    }
    return records, profile_keys(records, order).withColumns(density_columns)


def _infer_typed_column(key_stats: Row) -> Column:
    """Convert a key's values to the simplest type that fits all of them, falling back to JSON strings."""
    cell = col("record")[key_stats.field]
    if key_stats.n_other == 0:
        return as_list(cell) if key_stats.n_list else cell.cast("string")
    if key_stats.n_bigint == key_stats.n_records - key_stats.n_null:
        return cell.cast("bigint")
    return when(has_value(cell), to_comparison_key(cell))


def records_to_table(
    records: DataFrame, profile: DataFrame, max_columns: int | None = None
) -> DataFrame:
    """Flatten ``record`` into one column per profiled key. Absent keys and JSON nulls become null.

    A key becomes a string, string array or integer column if that type fits all of its values, with
    a scalar string treated as a single-element array where needed. Any other key becomes a JSON string
    column. Column names are sanitized, and the original key is stored as the column comment.
    """
    stats_by_key = {
        key_stats.field: key_stats
        for key_stats in collect_column_keys(profile, max_columns)
    }
    passthrough_cols = [name for name in records.columns if name != "record"]
    flattened_cols = [
        _infer_typed_column(stats_by_key[field]).alias(
            name, metadata={"comment": field}
        )
        for field, name in sanitize_column_names(
            stats_by_key, taken=passthrough_cols
        ).items()
    ]
    return records.select(*map(named, passthrough_cols), *flattened_cols)
