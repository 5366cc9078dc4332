"""Merge the cleaned wiki and catalog sources into the movies table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelmill.operators.columns import fill_zero_from
from reelmill.operators.filters import drop_rows_where
from reelmill.operators.joins import join_inner_suffixed
from reelmill.operators.skew import HotKeys

MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

# Suffixes that disambiguate catalog and wiki columns with the same name after the join.
SUFFIXES = ("_kaggle", "_wiki")

# Movie columns mapped to their names in a joined pair. The catalog takes precedence if both sources have the column.
PAIR_COLUMNS = {
    "kaggle_id": "id",
    "title": "title_kaggle",
    "wikipedia_url": "url",
    "release_date": "release_date_kaggle",
    "production_companies": "production_companies_kaggle",
}

# Metrics for which a catalog value of 0 means "unknown", mapped to (catalog column, wiki column).
METRIC_SOURCE_COLUMNS = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

# A wiki page dated after RECENT_AFTER that links to a film released before OLD_BEFORE is assumed to be
# mislinked to an older film with the same title.
RECENT_AFTER = date(1996, 1, 1)
OLD_BEFORE = date(1965, 1, 1)


def join_sources(
    wiki: DataFrame, catalog: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Inner join catalog rows to wiki rows on IMDb ID."""
    return join_inner_suffixed(
        catalog, wiki, ["imdb_id"], SUFFIXES, spread_by=["row_no"], hot=hot
    )


def is_suspect_match() -> Column:
    """Check whether a pair links a recent wiki page to a much older film. May be null if a date is missing."""
    return (col("release_date_wiki") > RECENT_AFTER) & (
        col("release_date_kaggle") < OLD_BEFORE
    )


def movie_column(name: str) -> Column:
    """Return the expression that derives the movie column ``name`` from a joined pair."""
    if name in METRIC_SOURCE_COLUMNS:
        primary, fallback = METRIC_SOURCE_COLUMNS[name]
        return fill_zero_from(col(primary).cast("double"), col(fallback)).alias(name)
    return col(PAIR_COLUMNS.get(name, name)).alias(name)


def reconcile_pairs(pairs: DataFrame) -> DataFrame:
    """Drop suspect pairs and select the source ``row_no`` and ``record_no``, followed by the movie columns."""
    return drop_rows_where(pairs, is_suspect_match()).select(
        "row_no", "record_no", *map(movie_column, MOVIE_COLUMNS)
    )
