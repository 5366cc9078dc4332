"""Schemas and reader for the raw film tables, stored as ``<name>.parquet`` files or directories in one location."""

from pyspark.sql import DataFrame, SparkSession

# Catalog columns, in CSV file order.
CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

RATINGS_HEADER = "userId,movieId,rating,timestamp"
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_epoch")

SCHEMAS = {
    "wiki_records": "record_no bigint, record_json string",
    "film_catalog": "row_no bigint, "
    + ", ".join(f"{name} string" for name in CATALOG_COLUMNS),
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_epoch bigint",
    "film_links": "movie_id bigint, imdb_no bigint, catalog_id bigint",
    "catalog_feed": "line_no bigint, exported_at timestamp_ntz, csv_text string",
    "rating_feed": "line_no bigint, file_no bigint, csv_text string",
    "crew_credits": "credit_no bigint, imdb_id string, film_year int, role string, name string, link_no bigint",
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, as_stored: bool = False
) -> DataFrame:
    """Read a raw table with its declared schema, or infer the schema from its files if ``as_stored`` is set."""
    reader = spark.read if as_stored else spark.read.schema(SCHEMAS[table_name])
    return reader.parquet(f"{data_dir}/{table_name}.parquet")
