"""Parse the catalog's JSON columns that list a film's genres, companies, countries and languages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_union,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    posexplode,
    transform,
    try_variant_get,
    when,
)

from reelmill.functions.cells import as_string, parse_json_as
from reelmill.operators.columns import unpivot_cases

LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
COLLECTION_COLUMN = "belongs_to_collection"

# Labels for films without a genre, and for totals across all genres, years or decades.
NO_GENRE_LABEL = "(none)"
TOTAL_LABEL = "(all)"


def _parse_items(column: str) -> Column:
    if column == COLLECTION_COLUMN:
        return array(parse_json_as(col(column), "variant"))
    return parse_json_as(col(column), "array<variant>")


def _extract_name(item: Column) -> Column:
    return as_string(try_variant_get(item, "$.name", "variant"))


def listed_names(column: str) -> Column:
    """Return a list column's distinct, non-empty names in order. Malformed or null JSON yields an empty array."""
    names = array_distinct(
        F.filter(
            transform(_parse_items(column), _extract_name), lambda name: name != ""
        )
    )
    return coalesce(names, array().cast("array<string>"))


def genres_or_default(genres: Column) -> Column:
    """Return the genre names, or ``[NO_GENRE_LABEL]`` if the array is null or empty."""
    return when(array_size(genres) > 0, genres).otherwise(array(lit(NO_GENRE_LABEL)))


def explode_with_total(labels: Column) -> Column:
    """Explode the distinct labels plus ``TOTAL_LABEL``, so a row counts once per label and once in the total."""
    return explode(array_union(labels, array(lit(TOTAL_LABEL))))


def get_film_genres(films_df: DataFrame) -> DataFrame:
    """Return each film's ``genres``, primary genre first, keyed by ``movie_id`` for joining to ratings."""
    return films_df.select(
        col("id").alias("movie_id"), listed_names("genres").alias("genres")
    )


def build_bridge_table(films_df: DataFrame) -> DataFrame:
    """Return one row per film, list and distinct name, with the position and key of its first occurrence."""
    cases = {
        column: {"items": _parse_items(column)}
        for column in (*LIST_COLUMNS, COLLECTION_COLUMN)
    }
    lists_df = films_df.select("id", unpivot_cases("list_name", cases))
    items_df = lists_df.select(
        "id", "list_name", posexplode("items").alias("index", "item")
    )
    item_key = coalesce(
        *(try_variant_get("item", path, "string") for path in ("$.id", "$.code"))
    )
    named_items_df = items_df.withColumn("name", _extract_name(col("item"))).filter(
        col("name") != ""
    )
    return named_items_df.groupBy("id", "list_name", "name").agg(
        (F.min("index") + 1).alias("position"),
        min_by(item_key, "index").alias("item_key"),
    )
