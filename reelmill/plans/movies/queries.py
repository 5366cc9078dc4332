"""Entry points for running the movie jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import profiling
from reelmill.operators.filters import drop_rows_where
from reelmill.operators.skew import find_hot_keys
from reelmill.plans.catalog.deliveries import CatalogTable
from reelmill.plans.data import FilmData
from reelmill.plans.movies import audits
from reelmill.plans.movies.finances import aggregate_finances_by_genre_and_decade
from reelmill.plans.movies.reconcile import (
    MOVIE_COLUMNS,
    is_suspect_match,
    movie_column,
    join_sources,
    reconcile_pairs,
)
from reelmill.plans.movies.refresh import MoviesTable
from reelmill.plans.movies.title_match import (
    fuzzy_match_unpaired,
    recover_movies_by_title,
)
from reelmill.workspace import materialize, new_scratch_path


def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wiki and catalog values side by side for every film present in both sources."""
    return FilmData(spark, data_dir).pairs.select(
        "row_no",
        "record_no",
        "imdb_id",
        "id",
        "title_wiki",
        "title_kaggle",
        "running_time",
        "runtime",
        "budget_wiki",
        "budget_kaggle",
        "box_office",
        "revenue",
        "release_date_wiki",
        "release_date_kaggle",
        "language",
        "original_language",
        "production_companies_wiki",
        "production_companies_kaggle",
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movies table by merging both sources, dropping suspect matches and backfilling unknown metrics."""
    return FilmData(spark, data_dir).movies.select(*MOVIE_COLUMNS)


def refresh_movies_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply catalog deliveries to the movies table in ``output_dir`` and return each movie's change status."""
    data = FilmData(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark, "movies")
    catalog = CatalogTable(spark, f"{base_dir}/catalog")
    catalog.start(data.films)
    movies = MoviesTable(spark, f"{base_dir}/movies", materialize(data.wiki))
    movies.start(catalog.read())
    affected_ids = catalog.apply(data.raw("catalog_feed"))
    changes = movies.refresh(catalog.read(), affected_ids)
    return changes.select(
        "kaggle_id",
        "change",
        "changed_columns",
        "imdb_id",
        "title",
        "runtime",
        "budget",
        "revenue",
    )


def match_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match films missed by the IMDb ID join on title and release year."""
    data = FilmData(spark, data_dir)
    return fuzzy_match_unpaired(data.wiki, data.catalog)


def recover_unmatched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build movie rows from high-confidence title matches, with the row numbers and IMDb IDs of both sources."""
    data = FilmData(spark, data_dir)
    return recover_movies_by_title(data.wiki, data.catalog)


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched films whose titles differ between sources, with the type of mismatch."""
    return audits.find_title_mismatches(FilmData(spark, data_dir).pairs)


def missing_match_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched films with a blank catalog title or no valid wiki release date."""
    return audits.find_missing_values(FilmData(spark, data_dir).pairs)


def suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs dropped during reconciliation because a recent film's page links to a much older film."""
    return audits.find_suspect_pairs(FilmData(spark, data_dir).pairs)


def compare_sources_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runtime, budget, revenue and release date between sources as 2D histograms."""
    return audits.compute_agreement_density(FilmData(spark, data_dir).pairs)


def parser_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often amounts, dates and durations parsed from free text match the known catalog values."""
    return audits.compute_parser_accuracy(FilmData(spark, data_dir).pairs)


def backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source supplied each movie's runtime, budget and revenue."""
    return audits.trace_metric_sources(FilmData(spark, data_dir).pairs)


def source_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each IMDb ID and whether it appears in the movies table."""
    data = FilmData(spark, data_dir)
    return audits.compute_match_coverage(data.wiki, data.raw("film_catalog"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    data = FilmData(spark, data_dir)
    return audits.compute_cleaning_funnel(
        data.records, data.raw("film_catalog"), data.pairs
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the movie columns and the catalog's ``video`` flag for constant values."""
    valid_pairs = drop_rows_where(FilmData(spark, data_dir).pairs, is_suspect_match())
    return profiling.find_constant_columns(
        valid_pairs.select(*map(movie_column, MOVIE_COLUMNS), "video")
    )


def genre_decade_finances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate budget, revenue and median return by genre and decade, with subtotals."""
    return aggregate_finances_by_genre_and_decade(FilmData(spark, data_dir).movies)
