"""Map ratings to catalog films through the link table, instead of assuming that movie ids equal catalog ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from reelmill.functions.text import format_title_id, well_formed_id
from reelmill.operators.joins import join_left_aggregate
from reelmill.operators.skew import find_hot_keys, join_skewed
from reelmill.plans.ratings.counts import COUNT_COLUMNS, counts_by_value, sums_of
from reelmill.workspace import materialize


def get_linked_ids(links: DataFrame) -> DataFrame:
    """Return each movie's smallest catalog id as ``linked_id``, and its number of distinct catalog ids."""
    non_null_links = links.dropna(subset=["movie_id", "catalog_id"])
    return non_null_links.groupBy("movie_id").agg(
        F.min("catalog_id").alias("linked_id"),
        count_distinct("catalog_id").alias("n_links"),
    )


def compute_linked_distribution(
    films: DataFrame, links: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count each film's linked movie ids, and their ratings per rating value."""
    per_movie = get_linked_ids(links).join(counts_by_value(ratings), "movie_id", "left")
    per_film = per_movie.groupBy("linked_id").agg(
        count("*").alias("n_movie_ids"), *sums_of(COUNT_COLUMNS)
    )
    return join_left_aggregate(
        films.select("id", "title"), per_film, "id", "linked_id", hot=[]
    )


def audit_movie_ids(
    ratings: DataFrame, links: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Check whether joining each rated movie id directly to the catalog agrees with the link table."""
    catalog_ids = catalog.select("id").distinct().withColumn("known", lit(True))
    hot_keys = find_hot_keys(links, ["catalog_id"])
    linked = join_skewed(
        get_linked_ids(links),
        catalog_ids.toDF("linked_id", "link_hit"),
        ["linked_id"],
        "left",
        spread_by=["movie_id"],
        hot=hot_keys,
    )
    rating_counts = (
        ratings.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
    )
    movies = rating_counts.join(linked, "movie_id", "left").join(
        catalog_ids.toDF("movie_id", "direct_hit"), "movie_id", "left"
    )
    direct_hit = col("direct_hit").isNotNull()
    status = (
        when(col("linked_id").isNull(), "no_link")
        .when(direct_hit & (col("linked_id") != col("movie_id")), "wrong_film")
        .when(direct_hit, "agrees")
        .when(col("link_hit"), "missed")
        .otherwise("not_in_catalog")
    )
    return movies.select(
        "movie_id",
        "n_ratings",
        "linked_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        direct_hit.alias("direct_hit"),
        status.alias("status"),
    )


def audit_title_links(links: DataFrame, films: DataFrame) -> DataFrame:
    """Validate each (catalog id, title id) pair in the link table against the catalog.

    If a link table column is misaligned, the title id belongs to another film, whose id is returned as ``owner_id``.
    """
    titles = materialize(
        films.select("id", well_formed_id(col("imdb_id"))).toDF("catalog_id", "listed")
    )
    owners = titles.groupBy(col("listed").alias("linked")).agg(
        F.min("catalog_id").alias("owner_id")
    )
    title_links = links.filter(col("catalog_id").isNotNull()).withColumn(
        "linked", format_title_id(col("imdb_no"))
    )
    pairs = materialize(
        title_links.groupBy("catalog_id", "linked").agg(count("*").alias("n_rows"))
    )
    with_catalog = join_skewed(
        pairs,
        titles.withColumn("known", lit(True)),
        ["catalog_id"],
        "left",
        spread_by=["linked"],
    )
    with_owner = join_skewed(
        with_catalog,
        owners,
        ["linked"],
        "left",
        spread_by=["catalog_id"],
        hot=find_hot_keys(pairs, ["linked"]),
    )
    linked_imdb_id = col("linked")
    catalog_imdb_id = col("listed")
    status = (
        when(col("known").isNull(), "not_in_catalog")
        .when(linked_imdb_id.isNull() | catalog_imdb_id.isNull(), "incomplete")
        .when(linked_imdb_id == catalog_imdb_id, "agrees")
        .when(col("owner_id").isNotNull(), "other_film")
        .otherwise("unknown_title")
    )
    return with_owner.select(
        "catalog_id",
        linked_imdb_id.alias("linked_imdb_id"),
        catalog_imdb_id.alias("catalog_imdb_id"),
        "owner_id",
        "n_rows",
        status.alias("status"),
    )
