"""Item-to-item film similarity based on shared fans (users who rated a film highly)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from reelmill.operators.dedup import top_n_per_key
from reelmill.operators.overlap import Overlaps
from reelmill.workspace import materialize

MIN_FAN_RATING = 4.0


def find_similar_films(
    current_ratings: DataFrame, n: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return the ``n`` most similar movies to each movie, by exact Jaccard similarity of their fans."""
    high_ratings = current_ratings.filter(col("rating") >= MIN_FAN_RATING)
    fans = materialize(
        high_ratings.select(
            col("movie_id").alias("item"), col("user_id").alias("group")
        )
    )
    pairs = (
        Overlaps(fans, min_shared)
        .closest_pairs(n)
        .withColumnsRenamed({"item_a": "movie_id", "item_b": "other_id"})
    )
    scored = pairs.withColumn(
        "similarity", expr("n_shared / (n_groups_a + n_groups_b - n_shared)")
    )
    ranked = top_n_per_key(scored, ["movie_id"], [desc("similarity"), "other_id"], n)
    return ranked.select("movie_id", "place", "other_id", "n_shared", "similarity")
