"""Detect duplicate catalog keys and group transitively linked ids."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from reelmill.functions.text import format_title_id, well_formed_id
from reelmill.operators.columns import unpivot_cases
from reelmill.operators.components import connected_components
from reelmill.operators.skew import join_skewed, materialize_counts
from reelmill.sources.tables import CATALOG_COLUMNS
from reelmill.workspace import materialize

KEY_COLUMNS = ("id", "imdb_id")


def find_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Return each duplicate key in the raw catalog, with its number of versions and conflicting columns.

    Keys are counted first so that only rows with duplicate keys are compared in full.
    """
    key_cols = ["key_column", "key_value"]
    cases = {name: {"key_value": col(name)} for name in KEY_COLUMNS}
    keyed_df = raw_df.select("*", unpivot_cases("key_column", cases)).filter(
        col("key_value") != ""
    )
    counts_df = keyed_df.groupBy(*key_cols).agg(
        count("*").alias("n_rows"), F.min("row_no").alias("first_row_no")
    )
    duplicate_keys_df, hot_keys = materialize_counts(
        counts_df.filter(col("n_rows") > 1), key_cols, "n_rows"
    )
    duplicate_rows_df = join_skewed(
        keyed_df, duplicate_keys_df, key_cols, spread_by=["row_no"], hot=hot_keys
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    conflicting_cols = array_compact(
        array(*(when(has_conflict(name), name) for name in CATALOG_COLUMNS))
    )
    versions_by_key = (
        duplicate_rows_df.drop("row_no").distinct().groupBy(*duplicate_keys_df.columns)
    )
    summary_df = versions_by_key.agg(
        count("*").alias("n_versions"), conflicting_cols.alias("differing_columns")
    )
    return summary_df.select(
        *key_cols, "n_rows", "n_versions", "first_row_no", "differing_columns"
    )


def _build_identifier_edges(df: DataFrame, **identifiers: Column) -> DataFrame:
    """Build edges between each row's ids, formatted as ``kind:value``. A row with one id yields a self-loop."""
    nodes = [
        concat(lit(f"{kind}:"), value.cast("string"))
        for kind, value in identifiers.items()
    ]
    edges = [
        struct(coalesce(a, b).alias("a"), coalesce(b, a).alias("b"))
        for a, b in combinations(nodes, 2)
    ]
    return df.select(inline(array(*edges))).filter(col("a").isNotNull())


def build_identity_groups(catalog_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Group the catalog, title and movie ids from both tables into connected components."""
    catalog_title_id = well_formed_id(col("imdb_id"))
    link_title_id = format_title_id(col("imdb_no"))
    edges_df = _build_identifier_edges(
        catalog_df, catalog=col("id"), title=catalog_title_id
    ).union(
        _build_identifier_edges(
            links_df,
            catalog=col("catalog_id"),
            movie=col("movie_id"),
            title=link_title_id,
        )
    )
    nodes_df = materialize(connected_components(edges_df))
    groups_df = nodes_df.groupBy("component").agg(
        F.min("node").alias("group_key"),
        count("*").alias("group_size"),
        count_if(col("node").startswith("catalog:")).alias("n_catalog_ids"),
    )
    return join_skewed(nodes_df, groups_df, ["component"], spread_by=["node"]).select(
        substring_index("node", ":", 1).alias("id_kind"),
        substring_index("node", ":", -1).alias("id_value"),
        "group_key",
        "group_size",
        "n_catalog_ids",
    )
