"""Check query results against hand-computed expected values, using synthetic film data."""

from datetime import date, datetime

import pyarrow.parquet as pq

from reelmill.plans.catalog.queries import (
    catalog_version_history,
    consolidate_catalog_films,
    dense_catalog_columns,
)
from reelmill.plans.movies.queries import match_by_title, recover_unmatched_movies
from reelmill.plans.people.queries import director_track_record
from reelmill.plans.ratings.queries import rating_bursts
from reelmill.plans.wiki.queries import pattern_coverage
from tests.odd_tables import (
    SECONDS_PER_DAY,
    make_catalog_fields,
    to_csv_record,
    add_row_numbers,
    page,
    write_tables,
)


def test_titles_match_within_one_edit_and_one_year_but_only_confident_matches_are_recovered(
    spark, tmp_path
):
    runtimes = [
        ("Harbour", 90),
        ("Storm 2", 90),
        ("Home", 90),
        ("Lantern", 140),
        ("Rally II", 90),
        *[("Echo", 90)] * 2,
    ]
    years = [
        ("Harbor", 2011),
        ("Storm 3", 2011),
        ("Home", 2010),
        ("HOME", 2010),
        ("Lantern", 2010),
    ]
    years += [("Rally III", 2010), ("Echo", 2009), ("Harbour", 2012)]
    wiki = [
        page(50 + n, title=title, Released="2010", Length=f"{m} minutes")
        for n, (title, m) in enumerate(runtimes)
    ]
    catalog = [
        make_catalog_fields(n + 1, title=title, release_date=f"{y}-06-15")
        for n, (title, y) in enumerate(years)
    ]
    data_dir = write_tables(
        tmp_path,
        wiki_records=add_row_numbers(wiki),
        film_catalog=add_row_numbers(catalog),
    )
    assert sorted(match_by_title(spark, data_dir).collect()) == [
        (1, 1, "Harbour", "Harbor", 1, 1, 1),
        (4, 4, "Storm 2", "Storm 3", 1, 1, 1),
        (7, 7, "Home", "Home", 0, 0, 2),
        (10, 13, "Lantern", "Lantern", 0, 0, 1),
        (13, 16, "Rally II", "Rally III", 1, 0, 1),
        (16, 19, "Echo", "Echo", 0, 1, 1),
        (19, 19, "Echo", "Echo", 0, 1, 1),
    ]
    recovered_df = recover_unmatched_movies(spark, data_dir).select(
        "title", "imdb_id", "wiki_imdb_id"
    )
    assert recovered_df.collect() == [("Harbor", "tt0000001", "tt0000050")]


def test_director_track_record_uses_only_revenue_from_strictly_earlier_releases(
    spark, tmp_path
):
    films = [
        (1, "2000-01-01", "100"),
        (2, "2000-01-11", "300"),
        (3, "2000-01-11", None),
        (4, "2001-01-11", "50"),
    ]
    data_dir = write_tables(
        tmp_path,
        wiki_records=add_row_numbers(
            [page(1), page(2), page(3), page(4, Director=["Ann Ash", "Bo Birch"])]
        ),
        film_catalog=add_row_numbers(
            [
                make_catalog_fields(n, release_date=day, revenue=revenue)
                for n, day, revenue in films
            ]
        ),
        ratings=[
            (1, 1, 4.0, 9),
            (1, 1, 4.0, 9),
            (2, 1, 1.0, 9),
            (None, 1, 5.0, 9),
            (3, 1, 7.0, 9),
        ],
    )
    assert sorted(
        director_track_record(spark, data_dir).drop("release_date").collect()
    ) == [
        ("Ann Ash", "tt0000001", 1, None, 100.0, None, 3.0),
        ("Ann Ash", "tt0000002", 2, 10, 300.0, 100.0, None),
        ("Ann Ash", "tt0000003", 3, 0, None, 100.0, None),
        ("Ann Ash", "tt0000004", 4, 366, 50.0, 200.0, None),
        ("Bo Birch", "tt0000004", 1, None, 50.0, None, None),
    ]


def test_new_version_is_created_only_when_a_tracked_column_changes(spark, tmp_path):
    updates = [(5, {"title": "C"}), (3, {"title": "Lost"}), (3, {"title": "B"})]
    updates += [(2, {"tagline": "new"}), (4, {"title": "B"})]
    feed = [
        (datetime(2025, 1, day), to_csv_record(make_catalog_fields(1, **changes)))
        for day, changes in updates
    ]
    data_dir = write_tables(
        tmp_path,
        film_catalog=add_row_numbers([make_catalog_fields(1)]),
        catalog_feed=add_row_numbers(feed),
    )
    jan_3 = datetime(2025, 1, 3)
    jan_5 = datetime(2025, 1, 5)
    history_df = catalog_version_history(spark, data_dir).select(
        "version_no", "valid_from", "valid_to", "title"
    )
    assert sorted(history_df.collect()) == [
        (1, None, jan_3, "Film 1"),
        (2, jan_3, jan_5, "B"),
        (3, jan_5, None, "C"),
    ]


def test_rating_burst_requires_five_times_the_trailing_four_week_average(
    spark, tmp_path
):
    daily_counts = {10: 57, 38: 10, 39: 10, 80: 9}
    ratings = [
        (100 * day + n, 1, 2.0, day * SECONDS_PER_DAY)
        for day, count in daily_counts.items()
        for n in range(count)
    ]
    ratings += [
        ratings[0],
        (1000, 2, 5.0, SECONDS_PER_DAY),
        (3900, 1, 2.0, 39 * SECONDS_PER_DAY + 1),
    ]
    assert sorted(
        rating_bursts(spark, write_tables(tmp_path, ratings=ratings)).collect()
    ) == [
        (1, date(1970, 1, 11), 57, 0, 2.0, 56),
        (1, date(1970, 2, 9), 10, 10, 2.0, 10),
    ]


def test_drops_catalog_columns_that_are_at_least_90_percent_null(spark, tmp_path):
    rows = [
        make_catalog_fields(n, tagline="x" * (n < 2), original_title="x" * (n < 1))
        for n in range(10)
    ]
    dense_df = dense_catalog_columns(
        spark, write_tables(tmp_path, film_catalog=add_row_numbers(rows))
    )
    assert dense_df.columns == [
        "row_no",
        "budget",
        "genres",
        "id",
        "imdb_id",
        "original_language",
        "overview",
        "popularity",
        "release_date",
        "revenue",
        "runtime",
        "tagline",
        "title",
        "video",
        "vote_average",
        "vote_count",
    ]


def test_merges_rows_transitively_linked_by_ids_into_one_complete_film(spark, tmp_path):
    rows = [
        make_catalog_fields(1, imdb_id="0", budget="0", runtime="0", title=None),
        make_catalog_fields(2, id="1", runtime=None),
        make_catalog_fields(2, runtime=None),
        make_catalog_fields(3, id="2", runtime="0"),
        make_catalog_fields(3, id=None, runtime="0"),
        *[make_catalog_fields(4, id=None, imdb_id="0")] * 2,
    ]
    films_df = consolidate_catalog_films(
        spark, write_tables(tmp_path, film_catalog=add_row_numbers(rows))
    )
    assert sorted(
        films_df.select(
            "row_nos", "ids", "imdb_id", "budget", "runtime", "title"
        ).collect()
    ) == [
        ([1, 4, 7, 10, 13], [1, 2], "tt0000002", 2000, 0.0, "Film 2"),
        ([16], [], "0", 4000, 90.0, "Film 4"),
        ([19], [], "0", 4000, 90.0, "Film 4"),
    ]


def test_pattern_end_anchor_allows_a_single_trailing_newline(spark, tmp_path):
    wiki = [
        page(n, Length=f"90 minutes{suffix}")
        for n, suffix in enumerate(["", "\n", "\n\n", "\r", " "])
    ]
    coverage_df = pattern_coverage(
        spark, write_tables(tmp_path, wiki_records=add_row_numbers(wiki))
    )
    assert coverage_df.filter("pattern = 'minutes_only'").first()[2:] == (5, 2)
