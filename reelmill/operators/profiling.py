"""Exact data profiling. Each function scans its input once, regardless of the number of columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    inline_outer,
    isnan,
    lit,
    map_from_arrays,
    struct,
    to_json,
    try_divide,
    when,
)

from reelmill.functions.cells import as_list, kind_of
from reelmill.functions.text import match_pattern
from reelmill.operators.columns import alias_columns, named, unpivot_cases
from reelmill.operators.ordering import with_position
from reelmill.workspace import materialize_with_metrics


def summarize(
    rows: DataFrame, label_col: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Evaluate all aggregates in a single pass and return one row per label."""
    structs = [
        struct(lit(label).alias(label_col), *alias_columns(aggs))
        for label, aggs in aggs_by_label.items()
    ]
    return rows.agg(array(*structs).alias("lines")).select(inline_outer("lines"))


def count_rows_by_stage(rows: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Evaluate one count aggregate per ``stage``, returning ``n_rows`` and ``n_dropped`` since the previous stage."""
    previous_counts = [lit(None).cast("bigint"), *stages.values()]
    aggs = {
        stage: {"n_rows": count, "n_dropped": previous - count}
        for (stage, count), previous in zip(stages.items(), previous_counts)
    }
    return summarize(rows, "stage", aggs)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type and completeness.

    NaN counts as missing. Empty strings count as values and are also reported separately.
    """
    n_rows = F.count("*")
    aggs = {}
    for position, (name, data_type) in enumerate(rows.dtypes, start=1):
        value = named(name)
        n_filled = F.count(
            when(~isnan(value), value) if data_type in ("float", "double") else value
        )
        aggs[name] = {
            "column_no": lit(position),
            "data_type": lit(data_type),
            "n_rows": n_rows,
            "n_filled": n_filled,
            "n_empty": (
                count_if(value == "")
                if data_type == "string"
                else lit(0).cast("bigint")
            ),
            "null_share": try_divide(n_rows - n_filled, n_rows),
        }
    return summarize(rows, "column_name", aggs)


def find_constant_columns(rows: DataFrame) -> DataFrame:
    """Report whether each column is constant (counting null as a value) and whether it is entirely null."""
    n_rows = F.count("*")
    aggs = {}
    for name, data_type in rows.dtypes:
        is_orderable = "map<" not in data_type and "variant" not in data_type
        value = named(name) if is_orderable else to_json(named(name))
        all_null = (n_rows > 0) & (F.count(value) == 0)
        all_equal = (
            (n_rows > 0) & (F.count(value) == n_rows) & (F.min(value) == F.max(value))
        )
        aggs[name] = {"is_constant": all_null | all_equal, "all_null": all_null}
    return summarize(rows, "column_name", aggs)


def pattern_coverage(
    rows: DataFrame, patterns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the non-null values and the matches for each string column and named pattern."""
    structs = [
        struct(
            lit(field).alias("field"),
            lit(name).alias("pattern"),
            F.count(named(field)).alias("n_texts"),
            count_if(match_pattern(named(field), pattern)).alias("n_matched"),
        )
        for field, field_patterns in patterns.items()
        for name, pattern in field_patterns.items()
    ]
    return rows.agg(array(*structs).alias("lines")).select(inline_outer("lines"))


def value_counts(rows: DataFrame, column_filters: Mapping[str, Column]) -> DataFrame:
    """Compute frequency tables for several columns, each over the rows that pass its filter.

    ``place`` ranks a column's values by descending frequency, breaking ties by value with nulls last.
    ``share`` is the value's fraction of the filtered rows. Pass ``isNotNull`` to exclude nulls.
    """
    cases = {
        name: {"value": named(name).cast("string"), "counted": condition}
        for name, condition in column_filters.items()
    }
    values = rows.select(unpivot_cases("column_name", cases)).filter("counted")
    sums = array(*(F.sum(when(col("column_name") == name, col("n"))) for name in cases))
    counts, metrics = materialize_with_metrics(
        values.groupBy("column_name", "value").agg(F.count("*").alias("n")), totals=sums
    )
    totals = map_from_arrays(
        lit(list(cases)), lit(list(metrics["totals"])).cast("array<bigint>")
    )
    ranked = with_position(
        counts, [desc("n"), asc_nulls_last("value")], by=["column_name"]
    )
    return ranked.select(
        "column_name",
        (col("position") + 1).alias("place"),
        "value",
        "n",
        (col("n") / totals[col("column_name")]).alias("share"),
    )


def value_counts_nested(rows: DataFrame, cell: Column) -> DataFrame:
    """Count string-or-list cells by ``kind`` and ``items``, treating each list as a single value.

    A string is distinct from the single-element list containing it. All other cells have kind ``missing``.
    """
    items = as_list(cell)
    return rows.groupBy(
        when(items.isNull(), "missing").otherwise(kind_of(cell)).alias("kind"),
        coalesce(items, array().cast("array<string>")).alias("items"),
    ).agg(F.count("*").alias("n"))
