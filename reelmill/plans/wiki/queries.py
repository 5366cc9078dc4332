"""Entry points for the wiki jobs, each reading from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size, when

from reelmill.functions.cells import as_list
from reelmill.functions.records import select_keys, drop_keys
from reelmill.operators.ordering import with_position
from reelmill.operators.profiling import value_counts_nested
from reelmill.operators.records import (
    profile_key_density,
    profile_keys,
    records_to_table,
)
from reelmill.plans.data import FilmData
from reelmill.plans.wiki import cleaning, conflicts, fields, texts
from reelmill.workspace import materialize, save, new_scratch_path


def select_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first scraped page of each film, with its IMDb ID and number of copies."""
    return cleaning.count_copies(FilmData(spark, data_dir).records)


def clean_wiki_table(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one typed row per film, with the standard columns plus a column for every other non-sparse field."""
    return cleaning.clean_wiki_records_wide(FilmData(spark, data_dir).records, strict)


def clean_wiki_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the full cleaned wiki table to ``output_dir`` and return its standard columns."""
    saved_df = save(
        clean_wiki_table(spark, data_dir, strict),
        output_dir or new_scratch_path(spark, "wiki"),
    )
    return saved_df.select("record_no", "imdb_id", *fields.STANDARD_COLUMNS)


def merge_field_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's canonical fields after merging aliases, with the source key of each value."""
    return conflicts.resolve_merged_fields(FilmData(spark, data_dir).records)


def fold_alt_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all alternate titles, and write the records to ``output_dir`` with those keys moved into one map."""
    alt_titles = select_keys(col("record"), fields.ALT_TITLE_KEYS)
    nested_df = FilmData(spark, data_dir).records.select(
        "record_no",
        when(size(alt_titles) > 0, alt_titles).alias(fields.ALT_TITLES),
        drop_keys(col("record"), fields.ALT_TITLE_KEYS).alias("record"),
    )
    saved_df = save(nested_df, output_dir or new_scratch_path(spark, "folded"))
    exploded_df = saved_df.select(
        "record_no", "record", explode(fields.ALT_TITLES).alias("title_kind", "cell")
    )
    return exploded_df.select(
        "record_no",
        "title_kind",
        as_list(col("cell")).alias("titles"),
        size("record").alias("other_keys"),
    )


def prune_sparse_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which fields are under 90% null, and write the films to ``output_dir`` with those fields as columns."""
    pages_df = cleaning.deduplicate_pages(FilmData(spark, data_dir).records)
    pages_df, profile_df = profile_key_density(
        cleaning.normalize_pages(pages_df), "record_no"
    )
    profile_df = materialize(profile_df)
    save(
        records_to_table(pages_df, profile_df.filter("kept")),
        output_dir or new_scratch_path(spark, "dense"),
    )
    return profile_df.select("field", "n_total", "n_missing", "kept").toDF(
        "field", "n_records", "n_null", "kept"
    )


def widen_wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all records into a wide table, with a sanitized column name for every distinct key."""
    records_df = FilmData(spark, data_dir).records
    return records_to_table(records_df, profile_keys(records_df, "record_no"))


def profile_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record key with its position in sort order, its frequency and its value types."""
    profile_df = profile_keys(FilmData(spark, data_dir).records, "record_no").drop(
        "n_bigint"
    )
    return with_position(profile_df, ["field"], "sort_no").withColumn(
        "sort_no", col("sort_no") + 1
    )


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per language or list of languages."""
    pages_df = cleaning.deduplicate_pages(
        FilmData(spark, data_dir).records, ["Language"]
    )
    return value_counts_nested(pages_df, cleaning.cell("Language"))


def parse_money_text(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse every budget and box office string into a dollar amount."""
    return texts.extract_money_amounts(FilmData(spark, data_dir).records, strict)


def parse_release_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse every release date string, both without and with support for days 1-9 of the month."""
    return texts.extract_release_dates(FilmData(spark, data_dir).records, strict)


def parse_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every running time string into its components and total minutes."""
    return texts.extract_running_times(FilmData(spark, data_dir).records)


def non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films' money, date and duration cells that are not plain strings."""
    return texts.find_non_string_cells(FilmData(spark, data_dir).records)


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films' money and duration strings matched by each candidate pattern."""
    return texts.compute_pattern_coverage(FilmData(spark, data_dir).records)


def unmatched_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films' money and duration strings that match none of the standard patterns."""
    return texts.find_unmatched_texts(FilmData(spark, data_dir).records)


def alias_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often merging two field aliases overwrites a different value."""
    return conflicts.count_alias_overwrites(FilmData(spark, data_dir).records)


def duplicate_page_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost by deduplicating each film to its first page."""
    return conflicts.find_duplicate_conflicts(FilmData(spark, data_dir).records)
