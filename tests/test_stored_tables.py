"""Tests that stored tables reach the same state regardless of batching, input order, replays or failed writes."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from reelmill import files
from reelmill.plans.catalog.deliveries import CatalogTable
from reelmill.plans.data import FilmData
from reelmill.plans.movies.refresh import MoviesTable
from reelmill.plans.ratings.queries import validate_ratings
from reelmill.plans.ratings.storage import MonthlyExport
from reelmill.plans.statements import inline_dependencies, get_statement
from reelmill.sinks import merged_table
from reelmill.sinks.merged_table import MergedTable
from reelmill.sources.tables import RATING_COLUMNS, SCHEMAS
from tests.support import assert_matches_sql, assert_same_rows, create_df

REBUILT_MOVIES = inline_dependencies("""
-- uses: movies_by_catalog
SELECT * EXCLUDE (row_no, record_no, video) FROM movies_by_catalog WHERE row_no IS NULL
""")


@pytest.fixture
def data(spark, odd_dir) -> FilmData:
    return FilmData(spark, odd_dir)


@pytest.fixture
def large_tables(monkeypatch):
    """Force the large-table code path, storing two batches as deltas before each compaction."""
    monkeypatch.setattr(merged_table, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(merged_table, "MAX_PENDING_SHARE", 1000)
    monkeypatch.setattr(merged_table, "MAX_PENDING_FOLDERS", 2)


def create_sum_table(spark, path) -> MergedTable:
    return MergedTable(
        spark,
        str(path),
        ["key"],
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )


def test_large_table_is_compacted_periodically(spark, tmp_path, large_tables):
    for version in range(5):
        assert create_sum_table(spark, tmp_path).merge(
            create_df(spark, [("all", 1), (str(version), 1)], "key string, n bigint")
        )
    table = create_sum_table(spark, tmp_path)
    assert [name[11:] for name in sorted(os.listdir(tmp_path))] == [
        "full",
        "changes",
        "changes",
        "full",
        "changes",
    ]
    expected = [("all", 5), *((str(version), 1) for version in range(5))]
    assert_same_rows(table.read().collect(), expected)
    assert_same_rows(spark.read.parquet(table.compact()).collect(), expected)
    assert (table.version, len(table.superseded())) == (4, 5)


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    df = create_df(spark, [("a", 1)], "key string, n bigint").repartition(2)
    table.merge(df, version=0)
    with pytest.raises(Exception, match="stop"):
        table.merge(df.withColumn("n", raise_error("stop").cast("bigint")), version=1)
    assert not table.merge(df, version=0)
    assert table.merge(df, version=1)
    assert table.read().collect() == [("a", 2)]


def test_catalog_upsert_handles_out_of_order_and_replayed_batches(
    spark, data, odd_dir, tmp_path, large_tables
):
    table = CatalogTable(spark, str(tmp_path))
    feed_df = data.raw("catalog_feed")
    table.start(data.films)
    for remainder in (1, 0, 1):
        table.apply(feed_df.filter(col("line_no") % 2 == remainder))
    table.start(data.films.limit(0))
    assert_matches_sql(table.read().toArrow(), get_statement("upsert_catalog"), odd_dir)
    assert_matches_sql(
        table.quarantine.read().toArrow(),
        get_statement("catalog_feed_rejects"),
        odd_dir,
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, data, odd_dir, tmp_path, large_tables
):
    catalog = CatalogTable(spark, f"{tmp_path}/catalog")
    movies = MoviesTable(spark, f"{tmp_path}/movies", data.wiki)
    catalog.start(data.films)
    movies.start(catalog.read())
    affected_df = catalog.apply(data.raw("catalog_feed"))
    first_refresh_df, second_refresh_df = (
        movies.refresh(catalog.read(), affected_df) for _ in range(2)
    )
    assert {row.change for row in first_refresh_df.collect()} == {
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    }
    assert {row.change for row in second_refresh_df.collect()} == {"unchanged"}
    assert movies.rows.version == 1
    assert_matches_sql(movies.read().toArrow(), REBUILT_MOVIES, odd_dir)


def test_validation_preserves_all_rows(spark, data, odd_dir, tmp_path):
    validate_ratings(spark, odd_dir, f"{tmp_path}/out")
    valid_rows, quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/out/status={status}")
        .select(*RATING_COLUMNS)
        .collect()
        for status in ("valid", "quarantined")
    )
    assert_same_rows(valid_rows, data.valid_ratings.collect())
    assert_same_rows(valid_rows + quarantined_rows, data.raw("ratings").collect())


def test_month_overwrite_leaves_other_partitions_unchanged(spark, tmp_path):
    def get_other_partition_mtimes() -> dict:
        paths = tmp_path.glob("out/month=*/*.parquet")
        return {
            path: path.stat().st_mtime_ns
            for path in paths
            if "1970-02" not in str(path)
        }

    february_start = 31 * 86_400
    rows = [
        (1, 1, 1.0, february_start - 1),
        (1, 1, 1.0, february_start),
        (1, 1, 1.0, 0),
    ]
    export = MonthlyExport(spark, f"{tmp_path}/out")
    export.write(create_df(spark, rows, SCHEMAS["ratings"]))
    mtimes_before = get_other_partition_mtimes()
    with pytest.raises(Exception, match="already exists"):
        export.write(create_df(spark, rows, SCHEMAS["ratings"]))
    export.rewrite(create_df(spark, rows * 2, SCHEMAS["ratings"]), "1970-02")
    assert len(mtimes_before) == 2 and get_other_partition_mtimes() == mtimes_before
    assert {row.month: row.n_rows for row in export.summary().collect()} == {
        "1970-01": 1,
        "1970-02": 2,
        "unknown": 1,
    }


@pytest.mark.parametrize(("n_renames", "n_rows"), [(0, 1), (1, 2), (2, 2)])
def test_month_overwrite_recovers_from_failure_at_any_step(
    spark, tmp_path, monkeypatch, n_renames, n_rows
):
    original_rename = files.rename
    completed_renames = []

    def failing_rename(*args) -> None:
        if len(completed_renames) == n_renames:
            raise RuntimeError("power cut")
        completed_renames.append(original_rename(*args))

    export = MonthlyExport(spark, f"{tmp_path}/out")
    export.write(create_df(spark, [(1, 1, 1.0, 1)], SCHEMAS["ratings"]))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(files, "rename", failing_rename)
        export.rewrite(
            create_df(spark, [(1, 1, 1.0, 1)] * 2, SCHEMAS["ratings"]), "1970-01"
        )
    assert MonthlyExport(spark, f"{tmp_path}/out").read().count() == n_rows
