"""Entity resolution for the catalog: merge duplicate and relisted rows into one record per film."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    isnull,
    lit,
    min_by,
    nullifzero,
    sort_array,
    struct,
)

from reelmill.functions.text import well_formed_id
from reelmill.operators.components import connected_components
from reelmill.operators.skew import join_skewed
from reelmill.workspace import materialize

# Columns in which placeholder values (zero or a malformed id) also mean "unknown".
UNKNOWN_TO_NULL = {
    "budget": nullifzero,
    "revenue": nullifzero,
    "runtime": nullifzero,
    "imdb_id": well_formed_id,
}


def _first_known_value(name: str) -> Column:
    """Aggregate a column to its first known value by ``row_no``, falling back to the first row's value."""
    value = col(name)
    known_value = UNKNOWN_TO_NULL[name](value) if name in UNKNOWN_TO_NULL else value
    return min_by(value, struct(isnull(known_value), "row_no")).alias(name)


def _with_film_key(catalog: DataFrame) -> DataFrame:
    """Add a ``film`` key shared by rows linked by catalog id or title id, directly or transitively.

    Each row is first mapped to the minimum catalog id for its title id, so connected components only need to be
    computed for the few title ids with multiple catalog ids.
    """
    df = materialize(catalog.withColumn("title_id", well_formed_id(col("imdb_id"))))
    min_ids = df.groupBy("title_id").agg(F.min("id").alias("lowest_id"))
    df = join_skewed(df, min_ids, ["title_id"], "left", spread_by=["row_no"])
    df = materialize(df.withColumn("node", coalesce("lowest_id", "id")))
    edges = df.filter("id != node").selectExpr("id AS a", "node AS b").distinct()
    with_components = join_skewed(
        df, connected_components(edges), ["node"], "left", spread_by=["row_no"]
    )
    film_key = coalesce(
        coalesce("component", "node").cast("string"),
        "title_id",
        concat(lit("row "), "row_no"),
    )
    return with_components.withColumn("film", film_key)


def consolidate_duplicates(catalog: DataFrame) -> DataFrame:
    """Merge each film's typed rows column by column, collecting the source ``row_nos`` and ``ids``.

    Catalog ids and well-formed title ids are unique in the result, so joining on either causes no fan-out.
    """
    merged = (
        _with_film_key(catalog)
        .groupBy("film")
        .agg(
            *map(_first_known_value, catalog.columns),
            sort_array(collect_list("row_no")).alias("row_nos"),
            sort_array(collect_set("id")).alias("ids"),
        )
    )
    return merged.drop("film")
