"""Tests that sketch estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, when

from reelmill.operators.sketches import approx_cardinality, approx_frequent_values
from reelmill.plans.profiling import queries as profiling
from reelmill.plans.ratings.queries import approx_genre_audience
from reelmill.plans.statements import inline_dependencies, get_statement
from tests.support import create_df, table_to_rows, run_sql

MEASURED_VALUES = inline_dependencies("""
-- uses: clean_catalog
SELECT * FROM (
    UNPIVOT (SELECT rating, CAST(rated_epoch AS DOUBLE) AS rated_epoch FROM ratings) ON COLUMNS(*)
    ) WHERE isfinite(value)
UNION ALL
SELECT * FROM (
    UNPIVOT (SELECT CAST(budget AS DOUBLE) AS budget, revenue, runtime, popularity FROM clean_catalog) ON COLUMNS(*)
    ) WHERE value <> 0 OR name = 'popularity'
""")


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Compare (key, key, count, distinct count) rows, allowing error only in the distinct count."""
    expected_by_key = {row[:2]: row[2:] for row in exact}
    assert sorted(row[:2] for row in estimated) == sorted(expected_by_key)
    for *key, n, estimate in estimated:
        expected_n, n_distinct = expected_by_key[tuple(key)]
        assert n == expected_n
        assert estimate <= n
        assert abs(estimate - n_distinct) <= max(0.05 * n_distinct, 2)


def test_column_cardinality(spark, folder):
    statistics = run_sql(get_statement("column_statistics"), folder)
    exact = statistics.select(["table_name", "column_name", "n_values", "n_distinct"])
    assert_counts_are_close(
        profiling.approx_column_cardinality(spark, folder).collect(),
        table_to_rows(exact),
    )


def test_cardinality_counts_empty_string_and_nan(spark):
    df = create_df(spark, [("", float("nan"), None)] * 4, "a string, b double, c int")
    assert approx_cardinality(df).collect() == [("a", 4, 1), ("b", 4, 1), ("c", 0, 0)]


def test_genre_audience(spark, folder):
    exact = table_to_rows(run_sql(get_statement("exact_genre_audience"), folder))
    assert_counts_are_close(approx_genre_audience(spark, folder).collect(), exact)


def test_quantiles(spark, folder):
    measures = dict(
        list(run_sql(MEASURED_VALUES, folder).to_pandas().groupby("name")["value"])
    )
    actual = profiling.approx_numeric_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == [
        (name, p) for name in sorted(measures) for p in (1, 25, 50, 75, 99)
    ]
    for measure, percentile, n, estimate in actual:
        values = measures[measure].to_numpy()
        assert n == len(values)
        assert estimate in values
        assert np.sum(values < estimate) <= (percentile / 100 + 0.001) * n + 1
        assert np.sum(values <= estimate) >= (percentile / 100 - 0.001) * n - 1


def assert_heavy_hitters_are_found(
    actual: list[tuple], exact_counts: dict[int, int]
) -> None:
    total = sum(exact_counts.values())
    assert {row[0] for row in actual} >= {
        value for value, n in exact_counts.items() if n >= 0.002 * total
    }
    for value, estimate, n_total in actual:
        assert n_total == total
        assert exact_counts[value] >= 0.001 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_most_rated_films(spark, folder):
    counts = run_sql(
        "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1",
        folder,
    )
    assert_heavy_hitters_are_found(
        profiling.approx_most_rated_films(spark, folder).collect(),
        dict(table_to_rows(counts)),
    )


def test_finds_heavy_hitters_despite_long_tail(spark):
    value = (
        when(col("id") < 60_000, floor(col("id") / 600))
        .otherwise(col("id"))
        .alias("value")
    )
    df = spark.range(300_000, numPartitions=2).select(value)
    counts = dict.fromkeys(range(100), 600) | dict.fromkeys(range(60_000, 300_000), 1)
    assert_heavy_hitters_are_found(
        approx_frequent_values(df, "value", 0.002).collect(), counts
    )
