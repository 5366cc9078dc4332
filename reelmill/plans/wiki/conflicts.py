"""Audit conflicts between key aliases and between duplicate pages: which values are kept and which are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
)

from reelmill.functions.cells import as_list, to_comparison_key, has_value
from reelmill.functions.records import present_keys
from reelmill.operators.columns import unpivot_cases
from reelmill.operators.records import explode_cells
from reelmill.operators.skew import join_skewed, materialize_counts
from reelmill.plans.wiki.cleaning import filter_film_pages
from reelmill.plans.wiki.fields import ALIASES, expand_aliases


def _collect_alias_keys(records: DataFrame) -> DataFrame:
    """Return one row per record and canonical ``field``, with the ``keys`` present for it in priority order."""
    cases = {
        field: {"keys": present_keys(col("record"), expand_aliases(field))}
        for field in ALIASES
    }
    return records.select("record_no", "record", unpivot_cases("field", cases))


def resolve_merged_fields(records: DataFrame) -> DataFrame:
    """Return each record's canonical fields after merging aliases, with the source key of each value."""
    source_key = col("keys")[0]
    present_fields = _collect_alias_keys(records).filter(array_size("keys") > 0)
    return present_fields.select(
        "record_no",
        "field",
        source_key.alias("source_key"),
        as_list(col("record")[source_key]).alias("items"),
    )


def count_alias_overwrites(records: DataFrame) -> DataFrame:
    """Count how often each pair of aliases co-occurs, how often they differ, and how often a null overwrites a value."""
    collisions = (
        _collect_alias_keys(records)
        .filter(array_size("keys") > 1)
        .select(
            "record",
            "field",
            col("keys")[0].alias("winning_key"),
            explode(F.slice("keys", 2, array_size("keys"))).alias("losing_key"),
        )
    )
    kept_value, dropped_value = (
        col("record")[col(key)] for key in ("winning_key", "losing_key")
    )
    return collisions.groupBy("field", "winning_key", "losing_key").agg(
        count("*").alias("n_records"),
        count_if(
            to_comparison_key(kept_value) != to_comparison_key(dropped_value)
        ).alias("n_different"),
        count_if(~has_value(kept_value) & has_value(dropped_value)).alias("n_erased"),
    )


def find_duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Find the raw keys on which duplicates of a page disagree, and flag those with no value in the first record.

    Only pages that were scraped more than once are exploded into cells.
    """
    pages = filter_film_pages(records).filter(col("imdb_id").isNotNull())
    page_counts = pages.groupBy("imdb_id").agg(
        count("*").alias("n_pages"), F.min("record_no").alias("first_no")
    )
    duplicate_ids, hot_keys = materialize_counts(
        page_counts.filter(col("n_pages") > 1), ["imdb_id"], "n_pages"
    )
    duplicates = join_skewed(
        pages, duplicate_ids, ["imdb_id"], spread_by=["record_no"], hot=hot_keys
    )
    cells = explode_cells(
        duplicates, "imdb_id", "n_pages", "first_no", "record_no"
    ).filter(has_value(col("cell")))
    summary = cells.groupBy("imdb_id", "field", "n_pages").agg(
        count("*").alias("n_filled"),
        count_distinct(to_comparison_key(col("cell"))).alias("n_values"),
        every(col("record_no") != col("first_no")).alias("lost"),
    )
    return summary.filter((col("n_values") > 1) | (col("n_filled") < col("n_pages")))
