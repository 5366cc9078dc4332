"""Budget and revenue aggregates by genre and decade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from reelmill.functions.dates import decade_of
from reelmill.operators.dedup import dedup_keep_first
from reelmill.operators.distributions import quantile
from reelmill.operators.ordering import with_position
from reelmill.plans.catalog.lists import (
    explode_with_total,
    listed_names,
    genres_or_default,
)


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Deduplicate movies by IMDb ID, keeping the first catalog row."""
    return dedup_keep_first(movies, ["imdb_id"], ["row_no"])


def aggregate_finances_by_genre_and_decade(movies: DataFrame) -> DataFrame:
    """Compute totals and the exact median return by genre and decade, with subtotals.

    Only films with a release date and a positive budget and revenue are included. Each film counts once per
    output row, whereas a cube over exploded genres would double-count multi-genre films in the subtotals.
    """
    is_complete = (
        (col("budget") > 0) & (col("revenue") > 0) & col("release_date").isNotNull()
    )
    films = (
        deduplicate_movies(movies)
        .filter(is_complete)
        .withColumn("genres", listed_names("genres"))
    )
    exploded = (
        films.withColumn("genre", explode_with_total(genres_or_default(col("genres"))))
        .withColumn(
            "decade",
            explode_with_total(array(decade_of(col("release_date")).cast("string"))),
        )
        .select("genre", "decade", "imdb_id", "budget", "revenue")
        .withColumn("return", col("revenue") / col("budget"))
    )
    ranked = with_position(
        exploded, ["return", "imdb_id"], by=["genre", "decade"], total="size"
    )
    return ranked.groupBy("genre", "decade").agg(
        count("*").alias("n_films"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
        quantile(col("return"), col("position"), col("size"), 0.5).alias(
            "median_return"
        ),
    )
