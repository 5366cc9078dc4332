"""Transform scraped records (``record_no``, ``record``) into a typed table with one row per film.

``record_no`` defines the scrape order and may be of any orderable type.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, parse_json

from reelmill.functions.cells import as_list, as_string, join_list
from reelmill.functions.dates import parse_date_text
from reelmill.functions.durations import parse_duration
from reelmill.functions.money import parse_money
from reelmill.functions.records import (
    first_present,
    nest_keys,
    matches_key_conditions,
    merge_aliases,
    select_keys,
    update_fields,
    drop_keys,
)
from reelmill.functions.text import extract_id
from reelmill.operators.columns import alias_columns
from reelmill.operators.dedup import dedup_keep_first
from reelmill.operators.records import profile_key_density, records_to_table
from reelmill.plans.wiki import fields


def cell(key: str) -> Column:
    """Return a canonical key's value with aliases resolved, without rebuilding the record."""
    return first_present(col("record"), fields.expand_aliases(key))


def has_director_and_link() -> Column:
    """Check whether a record has a director and a title link."""
    return matches_key_conditions(
        col("record"), any_of=fields.DIRECTOR_KEYS, all_of=[fields.LINK_KEY]
    )


def is_film() -> Column:
    """Check whether a record has a director and a title link and is not a series."""
    return has_director_and_link() & matches_key_conditions(
        col("record"), none_of=[fields.SERIES_KEY]
    )


def title_id() -> Column:
    """Extract the title id from a record's link, or return null if there is none."""
    return extract_id(as_string(cell(fields.LINK_KEY)))


def filter_film_pages(records: DataFrame) -> DataFrame:
    """Filter to film records and add their ``imdb_id``. Duplicates are kept."""
    return records.filter(is_film()).withColumn("imdb_id", title_id())


def deduplicate_pages(
    records: DataFrame, keys: Iterable[str] | None = None
) -> DataFrame:
    """Keep the first record per ``imdb_id``. Records with a null id are treated as a single film.

    Spark cannot prune map entries, so pass the required canonical ``keys`` to keep the rest out of the shuffle.
    """
    pages = filter_film_pages(records)
    if keys is not None:
        pages = pages.withColumn(
            "record", select_keys(col("record"), fields.expand_aliases(*keys))
        )
    return dedup_keep_first(pages, ["imdb_id"], ["record_no"])


def count_copies(records: DataFrame) -> DataFrame:
    """Return each film's first ``record_no``, that record's link and the number of scraped records as ``copies``."""
    links = filter_film_pages(records).select(
        "record_no", "imdb_id", as_string(cell(fields.LINK_KEY)).alias("imdb_link")
    )
    copy_counts = links.groupBy("imdb_id").agg(
        F.min("record_no").alias("record_no"),
        min_by("imdb_link", "record_no").alias("imdb_link"),
        count("*").alias("copies"),
    )
    return copy_counts.select(*links.columns, "copies")


def parse_field(
    key: str, text: Column, strict: bool = False, all_days: bool = False
) -> Column:
    """Parse a free-text field (release date, running time, budget or box office) into a typed value."""
    if key == "Release date":
        return parse_date_text(text, all_days, strict)
    if key == "Running time":
        return parse_duration(text)
    return parse_money(text, drop_citations=key == "Budget", strict=strict)


@cache
def _unparsed_columns() -> list[Column]:
    """Build the unparsed column expressions. Cached to avoid about a thousand JVM calls per streaming micro-batch."""
    return alias_columns(
        {name: as_string(cell(key)) for name, key in fields.STRING_COLUMNS.items()}
        | {name: join_list(cell(key)) for name, key in fields.PARSED_COLUMNS.items()}
        | {name: as_list(cell(key)) for name, key in fields.LIST_COLUMNS.items()}
    )


@cache
def _parsed_columns(strict: bool, all_days: bool) -> dict[str, Column]:
    return {
        name: parse_field(key, col(name), strict, all_days)
        for name, key in fields.PARSED_COLUMNS.items()
    }


def clean_wiki_records(
    records: DataFrame,
    strict: bool = False,
    all_days: bool = False,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per film, with all standard columns regardless of sparsity, followed by those in ``also``.

    Fields are extracted before the single shuffle, so that Spark can prune the ones a query does not use.
    They are parsed after deduplication, so that a dropped duplicate cannot fail a ``strict`` run.
    """
    pages = filter_film_pages(records).select(
        "record_no", "imdb_id", *_unparsed_columns(), *also
    )
    return dedup_keep_first(pages, ["imdb_id"], ["record_no"]).withColumns(
        _parsed_columns(strict, all_days)
    )


def _fold_alt_title_keys() -> Column:
    return nest_keys(col("record"), fields.ALT_TITLE_KEYS, fields.ALT_TITLES)


def normalize_pages(pages: DataFrame) -> DataFrame:
    """Merge each record's aliases, nest its alternate titles under one key and add an ``imdb_id`` key."""
    merged = pages.withColumn("record", merge_aliases(col("record"), fields.ALIASES))
    id_variant = coalesce(col("imdb_id").cast("variant"), parse_json(lit("null")))
    return merged.select(
        "record_no",
        update_fields(_fold_alt_title_keys(), {"imdb_id": id_variant}).alias("record"),
    )


def clean_wiki_records_wide(
    records: DataFrame, strict: bool = False, all_days: bool = False
) -> DataFrame:
    """Return the columns of ``clean_wiki_records``, followed by one column for each remaining non-sparse key."""
    standard_keys = fields.expand_aliases("imdb_id", *fields.STANDARD_COLUMNS.values())
    extra_fields = drop_keys(_fold_alt_title_keys(), standard_keys).alias("record")
    films, key_profile = profile_key_density(
        clean_wiki_records(records, strict, all_days, also=[extra_fields]), "record_no"
    )
    return records_to_table(films, key_profile.filter("kept"))
