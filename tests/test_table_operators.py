"""Tests for filters, joins, pivots and profiling on small DataFrames."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, create_map, parse_json

from reelmill.functions.text import is_blank
from reelmill.operators.columns import drop_sparse_columns, fill_zero_from
from reelmill.operators.dedup import dedup_keep_first
from reelmill.operators.distributions import (
    build_2d_histograms,
    describe_numeric,
    histogram,
)
from reelmill.operators.filters import drop_rows_where, is_mismatch, is_outside_domain
from reelmill.operators.joins import join_inner_suffixed, join_left_aggregate
from reelmill.operators.profiling import find_constant_columns, value_counts_nested
from reelmill.plans.catalog import queries as catalog
from reelmill.plans.catalog.cleaning import get_accepted_rows
from reelmill.sources.tables import SCHEMAS
from tests.odd_tables import make_catalog_fields, add_row_numbers, write_tables
from tests.support import assert_same_rows, create_df


def test_filters_handle_nulls_explicitly(spark):
    df = create_df(
        spark,
        [(1, "a", "a"), (2, "", "a"), (3, None, None), (4, " ", None)],
        "n int, x string, y string",
    )
    x, y = col("x"), col("y")

    def collect_ids(filtered_df):
        return sorted(row.n for row in filtered_df.collect())

    assert collect_ids(df.filter(is_outside_domain(x, ["a", " "]))) == [2, 3]
    assert collect_ids(df.filter(is_mismatch(x, y))) == [2, 3, 4]
    assert collect_ids(df.filter(is_blank(x))) == [2, 3]
    assert collect_ids(drop_rows_where(df, y == "a")) == [3, 4]


def test_fill_zero_from_replaces_only_zeros(spark):
    df = create_df(spark, [(0, 7), (5, 7), (None, 7), (0, None)], "a int, b int")
    assert [
        row[0] for row in df.select(fill_zero_from(col("a"), col("b"))).collect()
    ] == [7, 5, None, None]


def test_dedup_keep_first_groups_null_keys_and_ignores_input_order(spark):
    df = create_df(
        spark, [(4, None), (2, "a"), (3, None), (1, "a")], "n int, key string"
    ).repartition(3)
    deduped_df = dedup_keep_first(df, ["key"], ["n"])
    assert_same_rows(deduped_df.collect(), [(1, "a"), (3, None)])
    assert_same_rows(
        dedup_keep_first(deduped_df, ["key"], ["n"]).collect(), deduped_df.collect()
    )


def test_drops_column_with_exactly_ninety_percent_nulls(spark):
    df = create_df(
        spark,
        [(1, 1, 1), (1, None, None), *[(None, None, None)] * 8],
        "`a.b` int, c int, d int",
    )
    assert drop_sparse_columns(df).columns == ["a.b"]
    assert drop_sparse_columns(df, keep=["d"]).columns == ["a.b", "d"]


def test_suffixed_join_fans_out_duplicate_keys_and_skips_null_keys(spark):
    left_df = create_df(spark, [("k", 1), ("k", 2), (None, 3)], "key string, v int")
    right_df = create_df(spark, [("k", 7, 8), (None, 9, 9)], "key string, V int, w int")
    joined_df = join_inner_suffixed(left_df, right_df, ["key"], ("_l", "_r"))
    assert joined_df.columns == ["key", "v_l", "V_r", "w"]
    assert_same_rows(joined_df.collect(), [("k", 1, 7, 8), ("k", 2, 7, 8)])
    null_safe_df = join_inner_suffixed(
        left_df, right_df, ["key"], ("_l", "_r"), null_safe=True
    )
    assert_same_rows(null_safe_df.collect(), [*joined_df.collect(), (None, 3, 9, 9)])


def test_left_join_fills_missing_counts_with_zero_and_preserves_other_nulls(spark):
    df = create_df(spark, [(None, 1), (5, 2), (None, None)], "v int, id int")
    counts_df = create_df(spark, [(1, 3, None), (9, 1, 1)], "key int, a int, b int")
    expected = [(None, 1, 3, 0), (5, 2, 0, 0), (None, None, 0, 0)]
    assert_same_rows(
        join_left_aggregate(df, counts_df, "id", "key").collect(), expected
    )


def test_value_counts_treats_list_as_single_value(spark):
    json_df = create_df(
        spark,
        [(text,) for text in ('"a"', '["a"]', '["a","b"]', '["b","a"]', "null", None)],
        "t string",
    )
    list_counts = [("list", items, 1) for items in (["a"], ["a", "b"], ["b", "a"])]
    expected = [("string", ["a"], 1), *list_counts, ("missing", [], 2)]
    assert_same_rows(value_counts_nested(json_df, parse_json("t")).collect(), expected)


def test_find_constant_columns_treats_null_as_value(spark):
    df = create_df(
        spark, [("x", None, "x"), ("x", None, None)], "a string, b string, c string"
    )
    report_df = find_constant_columns(df.withColumn("d", create_map("a", "a")))
    assert_same_rows(
        report_df.collect(),
        [
            ("a", True, False),
            ("b", True, True),
            ("c", False, False),
            ("d", True, False),
        ],
    )


def test_distributions_handle_single_value(spark):
    df = create_df(spark, [(3.0,), (None,), (float("nan"),)], "x double")
    assert describe_numeric(df, "x").first() == (1, 3, None, 3, 3, 3, 3, 3)
    bins = histogram(df, "x").orderBy("bin").collect()
    assert [row.n for row in bins] == [0, 0, 0, 0, 0, 1, 0, 0, 0, 0]
    assert (bins[0].lower_edge, bins[-1].upper_edge) == (2.5, 3.5)
    assert build_2d_histograms(df, {"m": (col("x"), col("x"))}).collect() == [
        ("m", 6, 6, 1)
    ]


def test_stddev_is_numerically_stable_with_large_offset(spark):
    df = create_df(spark, [(1e12 + delta,) for delta in (1, 2, 3, 10)], "x double")
    summary = describe_numeric(df, "x").first()
    assert summary.std == pytest.approx((50 / 3) ** 0.5)
    assert (summary.p25, summary.p50, summary.p75) == (
        1e12 + 1.75,
        1e12 + 2.5,
        1e12 + 4.75,
    )


def test_every_catalog_row_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    accepted_df = catalog.clean_catalog(spark, odd_dir, f"{tmp_path}/quarantine")
    raw_df = spark.read.parquet(f"{odd_dir}/film_catalog.parquet")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        *raw_df.columns
    )
    assert_same_rows(
        quarantined_df.collect(),
        raw_df.join(accepted_df, "row_no", "left_anti").collect(),
    )


def test_strict_catalog_cleaning_raises_only_for_invalid_non_adult_rows(spark):
    rows = [
        make_catalog_fields(1),
        make_catalog_fields(2, adult="True", id="x"),
        make_catalog_fields(3, adult=None, id="x"),
    ]
    assert (
        get_accepted_rows(
            create_df(spark, add_row_numbers(rows), SCHEMAS["film_catalog"]),
            strict=True,
        ).count()
        == 1
    )
    rows.append(make_catalog_fields(4, runtime="90 min"))
    with pytest.raises(SparkRuntimeException, match="90 min"):
        get_accepted_rows(
            create_df(spark, add_row_numbers(rows), SCHEMAS["film_catalog"]),
            strict=True,
        ).count()


def test_rejoins_only_adjacent_row_fragments(spark, tmp_path):
    # Deliberately split each record across two rows.
    def make_fragments(film_id: int) -> list[list]:
        fields = make_catalog_fields(film_id, overview="Start")
        return [[*fields[:9], *[None] * 12], ["end", *fields[9:], *[None] * 8]]

    non_adjacent_rows = [
        make_fragments(2)[0],
        make_catalog_fields(3),
        make_fragments(2)[1],
    ]
    input_dir = write_tables(
        tmp_path, film_catalog=add_row_numbers([*make_fragments(1), *non_adjacent_rows])
    )
    intact_df = create_df(
        spark,
        add_row_numbers([make_catalog_fields(1, overview="Start\nend")]),
        SCHEMAS["film_catalog"],
    )
    assert (
        catalog.rejoin_broken_rows(spark, input_dir).collect()
        == get_accepted_rows(intact_df).collect()
    )
