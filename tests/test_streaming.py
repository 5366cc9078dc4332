"""Tests that streaming results match batch results despite out-of-order rows and mid-batch failures."""

import os
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmill.cli import main
from reelmill.plans.data import FilmData
from reelmill.plans.statements import inline_dependencies, get_statement
from reelmill.sinks import merged_table, sorted_log
from reelmill.sources.tables import RATINGS_HEADER, SCHEMAS
from reelmill.streaming.batches import read_parquet_stream, read_rating_csv_stream
from reelmill.streaming.movies import StreamedMovies
from reelmill.streaming.ratings import (
    DailyRatings,
    GenreActivity,
    RatingCounts,
    RatingSessions,
)
from tests.odd_tables import make_catalog_fields, add_row_numbers, page, write_tables
from tests.support import assert_matches_sql, counted_rows, create_df

NUMBERED_MOVIES = inline_dependencies("""
-- uses: numbered_movies
SELECT * EXCLUDE (video) FROM numbered_movies
""")

# Each entry is (job class, streaming source table, static inputs, reference SQL).
JOBS = [
    (RatingCounts, "ratings", [], get_statement("counts_by_movie_and_rating")),
    (DailyRatings, "ratings", [], get_statement("ratings_per_day")),
    (RatingSessions, "ratings", [], get_statement("rating_sessions")),
    (GenreActivity, "ratings", ["genres"], get_statement("genre_windows")),
    (StreamedMovies, "wiki_records", ["catalog"], NUMBERED_MOVIES),
]


def write_shuffled_files(source_path: str, output_dir) -> None:
    """Write a table's rows in random order across three Parquet files, plus one empty file."""
    table = pq.read_table(source_path)
    indices = random.Random(4).sample(range(table.num_rows), table.num_rows)
    output_dir.mkdir()
    pq.write_table(table.slice(0, 0), output_dir / "empty.parquet")
    for file_no in range(3):
        pq.write_table(
            table.take(indices[file_no::3]), output_dir / f"{file_no}.parquet"
        )


@pytest.mark.parametrize(
    ("job_type", "table", "static", "sql"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_stream_recovers_from_failures(
    spark, odd_dir, tmp_path, monkeypatch, job_type, table, static, sql
):
    monkeypatch.setattr(merged_table, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(sorted_log, "FAN_IN", 2)
    write_shuffled_files(f"{odd_dir}/{table}.parquet", tmp_path / "in")
    stream = read_parquet_stream(spark, f"{tmp_path}/in", table, files_per_batch=1)

    def create_job():
        return job_type(
            spark,
            f"{tmp_path}/state",
            *(getattr(FilmData(spark, odd_dir), name) for name in static),
        )

    def run_until_failure(batch_id: int, after_merging: bool) -> None:
        job = create_job()
        original_merge = job.table.merge

        def failing_merge(df, version):
            if version != batch_id or after_merging:
                original_merge(df, version)
            if version == batch_id:
                raise RuntimeError("power cut")

        job.table.merge = failing_merge
        with pytest.raises(Exception, match="power cut"):
            job.catch_up(stream)

    run_until_failure(1, after_merging=True)
    run_until_failure(2, after_merging=False)
    assert_matches_sql(create_job().catch_up(stream).toArrow(), sql, odd_dir)


def test_late_arriving_earlier_page_inserts_or_deletes_film(spark, tmp_path):
    old_films = [
        make_catalog_fields(film_id, release_date="1950-01-01") for film_id in (1, 2)
    ]
    catalog_df = FilmData(
        spark, write_tables(tmp_path, film_catalog=add_row_numbers(old_films))
    ).catalog
    job = StreamedMovies(spark, f"{tmp_path}/state", catalog_df)
    batches = [
        [(8, page(1, Released="1950")), (9, page(2, Released="2020"))],
        [(1, page(1, Released="2020")), (2, page(2, Released="1950"))],
    ]
    for batch_id, (batch, expected) in enumerate(zip(batches, [(1, 8), (2, 2)])):
        job.apply(create_df(spark, batch, SCHEMAS["wiki_records"]), batch_id)
        assert job.read().select("kaggle_id", "record_no").collect() == [expected]


def test_running_job_merges_sessions_on_late_rating(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job = RatingSessions(spark, f"{tmp_path}/state")
    query = job.start(
        read_rating_csv_stream(spark, f"{tmp_path}/in"), every="100 milliseconds"
    )

    def ingest_and_get_sessions(filename: str, *timestamps: int) -> list[tuple]:
        (tmp_path / filename).write_text(
            "\n".join(
                [RATINGS_HEADER, *(f"1,2,3.0,{timestamp}" for timestamp in timestamps)]
            )
        )
        (tmp_path / filename).rename(tmp_path / "in" / filename)
        # Wait twice: the first call may return after a file listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
        return sorted(
            job.read().select("first_epoch", "last_epoch", "n_ratings").collect()
        )

    try:
        assert ingest_and_get_sessions("a.csv", 100, 3700) == [
            (100, 100, 1),
            (3700, 3700, 1),
        ]
        assert ingest_and_get_sessions("b.csv", 1900) == [(100, 3700, 3)]
    finally:
        query.stop()


def test_cli_follow_streams_input_directory(spark, odd_dir, tmp_path):
    write_shuffled_files(f"{odd_dir}/ratings.parquet", tmp_path / "in")
    for _ in range(2):
        main(
            [
                "follow",
                "counts",
                "--input",
                f"{tmp_path}/in",
                "--state",
                f"{tmp_path}/state",
            ]
        )
    counts_df = RatingCounts(spark, f"{tmp_path}/state").read()
    assert_matches_sql(
        counts_df.toArrow(), get_statement("counts_by_movie_and_rating"), odd_dir
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_file_with_old_mtime_is_read_exactly_once_after_restart(
    spark, tmp_path, file_format
):
    (tmp_path / "in").mkdir()

    def ingest_and_get_count(filename: str, mtime: int) -> int:
        path = tmp_path / "in" / filename
        if file_format == "csv":
            path.write_text(f"{RATINGS_HEADER}\n1,2,3.0,4")
            stream = read_rating_csv_stream(spark, str(path.parent))
        else:
            pq.write_table(
                pa.table({"user_id": [1], "movie_id": [2], "rating": [3.0]}), path
            )
            stream = read_parquet_stream(spark, str(path.parent), "ratings")
        os.utime(path, (mtime, mtime))
        return RatingCounts(spark, f"{tmp_path}/state").catch_up(stream).first().n

    assert [
        ingest_and_get_count("new", 1_700_000_000),
        ingest_and_get_count("backfill", 1),
        ingest_and_get_count("backfill", 1),
    ] == [1, 2, 2]


def test_malformed_line_is_quarantined_without_failing_stream(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"{RATINGS_HEADER}\n1,2,3.0,NA\none,2,3.0,4")
    counts_df = RatingCounts(spark, f"{tmp_path}/state").catch_up(
        read_rating_csv_stream(spark, f"{tmp_path}/in")
    )
    assert counts_df.collect() == [(2, 3.0, 1)]
    assert (
        spark.read.parquet(f"{tmp_path}/state/checkpoint/quarantine").first().csv_text
        == "one,2,3.0,4"
    )


def test_sorted_log_compacts_earlier_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sorted_log, "FAN_IN", 3)
    log = sorted_log.SortedLog(spark, str(tmp_path), "day int", ["day"])
    for batch_id in (*range(9), 8, 9, 10):
        assert log.append(
            create_df(spark, [(-batch_id,)], "day int"), batch_id
        ).collect() == [(-batch_id,)]
    assert [row.day for row in log.before(9).collect()] == list(range(-8, 1))
    assert len(log.before(11).inputFiles()) == 3
    assert len(log.superseded()) == 11


@pytest.mark.parametrize("broadcast_bytes", ["-1"], indirect=True)
def test_large_batch_is_deduplicated_in_one_pass_and_stored_sorted(
    spark, tmp_path, broadcast_bytes
):
    job = DailyRatings(spark, str(tmp_path))
    passes = []
    for batch_id in range(2):
        batch_df = create_df(
            spark,
            [(n, batch_id, 3.0, 200_000 - 100 * n) for n in range(1000)],
            SCHEMAS["ratings"],
        )
        with counted_rows(spark) as row_counts:
            job.apply(batch_df, batch_id)
        passes.append((row_counts.read // 1000, row_counts.shuffled // 1000))
    # Previously stored ratings account for one of the second batch's three reads and one of its three shuffles.
    assert passes == [(1, 2), (3, 3)]
    stored_times = [
        pq.read_table(path)["rated_epoch"].to_pylist()
        for path in tmp_path.glob("seen/*/*.parquet")
    ]
    assert sum(map(len, stored_times)) == 2000 and all(
        times == sorted(times) for times in stored_times
    )


@pytest.mark.parametrize("broadcast_bytes", ["8k"], indirect=True)
def test_small_batch_does_not_shuffle_stored_ratings_for_same_day(
    spark, tmp_path, broadcast_bytes
):
    job = DailyRatings(spark, str(tmp_path))
    job.apply(
        create_df(spark, [(n, 1, 3.0, 5) for n in range(10_000)], SCHEMAS["ratings"]), 0
    )
    with counted_rows(spark) as row_counts:
        job.apply(
            create_df(spark, [(7, 1, 3.0, 5), (7, 2, 3.0, 5)], SCHEMAS["ratings"]), 1
        )
    assert row_counts.shuffled < 20
    assert job.read().collect() == [(date(1970, 1, 1), 10_001, 1, 3.0)]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"], indirect=True)
@pytest.mark.parametrize(
    "opening", [[], [[]]], ids=["full first batch", "empty first batch"]
)
def test_daily_ratings_skip_invalid_rows_and_count_duplicates_across_batches(
    spark, tmp_path, broadcast_bytes, opening
):
    duplicate = (1, 1, 4.0, 86_399)
    late = (2, 1, 1.0, 1)
    next_day = (1, 1, 5.0, 86_400)
    invalid = [
        (None, 1, 4.0, 5),
        (1, None, 4.0, 5),
        (1, 1, None, 5),
        (1, 1, 4.0, None),
        (1, 1, 4.2, 5),
        (1, 1, 4.0, 0),
    ]
    batches = [
        [duplicate, duplicate, *invalid],
        [],
        [duplicate, next_day],
        invalid,
        [late, late, duplicate, next_day],
    ]
    job = DailyRatings(spark, str(tmp_path))
    for batch_id, batch in enumerate(opening + batches):
        job.apply(create_df(spark, batch, SCHEMAS["ratings"]), batch_id)
    assert sorted(job.read().collect()) == [
        (date(1970, 1, 1), 2, 4, 2.5),
        (date(1970, 1, 2), 1, 1, 5.0),
    ]
