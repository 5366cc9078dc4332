"""Entry points for the catalog jobs, each run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.columns import drop_sparse_columns
from reelmill.plans.catalog import (
    cleaning,
    consolidation,
    deliveries,
    duplicates,
    lists,
    repair,
)
from reelmill.plans.data import FilmData
from reelmill.workspace import save, new_scratch_path


def clean_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the typed catalog, quarantining adult and malformed rows in ``output_dir``."""
    raw_df = FilmData(spark, data_dir).raw("film_catalog")
    save(
        cleaning.rejected_rows(raw_df),
        output_dir or new_scratch_path(spark, "quarantine"),
    )
    return cleaning.get_accepted_rows(raw_df, strict)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows rejected by cleaning, with the reason and the invalid columns."""
    rejected_df = cleaning.rejected_rows(FilmData(spark, data_dir).raw("film_catalog"))
    return rejected_df.select("row_no", "reason", "bad_columns", "adult", "id", "title")


def rejoin_broken_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge catalog records that were split by a line break in the overview and return them as typed rows."""
    return cleaning.get_accepted_rows(
        repair.merge_split_rows(FilmData(spark, data_dir).raw("film_catalog"))
    )


def dense_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed catalog without the columns that are at least 90% null."""
    return drop_sparse_columns(FilmData(spark, data_dir).catalog, keep=["row_no"])


def catalog_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog feed records that fail validation, with their raw text and rejection reason."""
    return deliveries.get_rejected_records(
        deliveries.validate_feed(FilmData(spark, data_dir).raw("catalog_feed"))
    )


def catalog_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate catalog keys, which cause join fan-out, and whether their rows conflict."""
    return duplicates.find_duplicate_keys(FilmData(spark, data_dir).raw("film_catalog"))


def consolidate_catalog_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one consolidated record per film, merged from the rows that share either of its ids."""
    return consolidation.consolidate_duplicates(FilmData(spark, data_dir).catalog)


def film_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalog, title and movie ids that are linked directly or transitively."""
    data = FilmData(spark, data_dir)
    return duplicates.build_identity_groups(data.catalog, data.raw("film_links"))


def normalize_catalog_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each film's genres, companies, countries, languages and collection into a bridge table."""
    return lists.build_bridge_table(FilmData(spark, data_dir).films)


def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed deliveries into a catalog table in ``output_dir`` and return its contents."""
    data = FilmData(spark, data_dir)
    table = deliveries.CatalogTable(
        spark, output_dir or new_scratch_path(spark, "catalog")
    )
    table.start(data.films)
    table.apply(data.raw("catalog_feed"))
    return table.read()


def catalog_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the history of each film's title, date and metrics across deliveries and save it to ``output_dir``."""
    data = FilmData(spark, data_dir)
    history_df = deliveries.build_version_history(data.films, data.raw("catalog_feed"))
    return save(history_df, output_dir or new_scratch_path(spark, "history"))
