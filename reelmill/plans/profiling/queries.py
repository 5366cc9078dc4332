"""Entry points for the profiling queries, which read from a data directory."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullifzero

from reelmill.functions.text import blank_to_null
from reelmill.operators import distributions, ordering, profiling, sketches
from reelmill.operators.drift import compute_column_drift
from reelmill.plans.catalog.cleaning import COLUMN_TYPES
from reelmill.plans.catalog.deliveries import validate_feed, parse_feed_entries
from reelmill.plans.data import FilmData
from reelmill.sources.tables import read_table

PROFILED_TABLES = ("film_catalog", "ratings", "film_links")
PERCENTILES = (1, 25, 50, 75, 99)


def _union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )


def _profile_each_table(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = {
        name: read_table(spark, data_dir, name, as_stored=True)
        for name in PROFILED_TABLES
    }
    return _union_with_label(
        "table_name", {name: profile_fn(table) for name, table in tables.items()}
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and fill rate of each raw column."""
    return _profile_each_table(spark, data_dir, profiling.profile_columns)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column, to identify candidate keys and constant columns."""
    return _profile_each_table(spark, data_dir, sketches.approx_cardinality)


def preview_records(
    spark: SparkSession, data_dir: str, n: int = 5, slice_start: int = 3600
) -> DataFrame:
    """Return the first ``n`` scraped records, the last ``n``, and ``n`` starting at position ``slice_start``."""
    records = read_table(spark, data_dir, "wiki_records")
    sections = {
        "head": ordering.head_rows(records, "record_no", n),
        "tail": ordering.tail_rows(records, "record_no", n),
        "slice": ordering.slice_rows(
            records, "record_no", slice_start, slice_start + n
        ),
    }
    return _union_with_label("section", sections)


def sample_catalog_rows(
    spark: SparkSession, data_dir: str, n: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of exactly ``n`` raw catalog rows."""
    return ordering.sample_rows(
        read_table(spark, data_dir, "film_catalog"), "row_no", n, seed
    )


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the adult flag, and for the video flag and language of non-adult films."""
    not_adult = col("adult") == "False"
    column_filters = {
        "adult": col("adult").isNotNull(),
        "video": not_adult & col("video").isNotNull(),
        "original_language": not_adult,
    }
    raw = read_table(spark, data_dir, "film_catalog")
    cleaned = raw.withColumns(
        {name: blank_to_null(col(name)) for name in column_filters}
    )
    return profiling.value_counts(cleaned, column_filters)


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of all rating values."""
    return distributions.describe_numeric(
        read_table(spark, data_dir, "ratings"), "rating"
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of rating values with ten equal-width bins over the observed range."""
    return distributions.histogram(read_table(spark, data_dir, "ratings"), "rating")


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ratings, rating timestamps and numeric catalog columns, ignoring missing values."""
    data = FilmData(spark, data_dir)
    rating_cols = {name: col(name) for name in ("rating", "rated_epoch")}
    catalog_cols = {name: nullifzero(name) for name in ("budget", "revenue", "runtime")}
    return sketches.approx_quantiles(
        data.raw("ratings"), rating_cols, PERCENTILES
    ).union(
        sketches.approx_quantiles(
            data.catalog, catalog_cols | {"popularity": col("popularity")}, PERCENTILES
        )
    )


def approx_most_rated_films(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the movies that account for at least ``share`` of all ratings (heavy hitters), in bounded memory."""
    return sketches.approx_frequent_values(
        read_table(spark, data_dir, "ratings"), "movie_id", share
    )
