"""Recommend films using item-based collaborative filtering and popularity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmill.operators.dedup import top_n_per_key
from reelmill.operators.ordering import with_position
from reelmill.operators.skew import (
    SaltedRows,
    can_broadcast,
    find_hot_keys,
    join_skewed,
    materialize_counts,
    estimate_num_partitions,
)
from reelmill.plans.ratings.similarity import MIN_FAN_RATING, find_similar_films
from reelmill.workspace import materialize

# How strongly similarity to a user's liked films boosts a film's rating count in its score.
AFFINITY_WEIGHT = 20.0
RANKS_PER_BUCKET = 10_000
NUM_SIMILAR_FILMS = 10


def _get_popularity_ranks(users_df: DataFrame, n: int, n_ranks: int) -> DataFrame:
    """Return the popularity ranks guaranteed to include each user's ``n`` most popular unrated movies."""
    last_rank = col("n_train") + (n - 1)
    bucket_starts = explode(
        sequence(lit(0).cast("bigint"), last_rank, lit(RANKS_PER_BUCKET))
    )
    buckets_df = users_df.select(
        "user_id", last_rank.alias("last"), bucket_starts.alias("start")
    )
    buckets_df = buckets_df.repartition(
        estimate_num_partitions(users_df, n_ranks), "user_id", "start"
    )
    bucket_ranks = sequence(
        "start", least(col("start") + (RANKS_PER_BUCKET - 1), "last")
    )
    return buckets_df.select("user_id", explode(bucket_ranks).alias("position"))


def _aggregate_scores(
    candidates_df: DataFrame, n_candidates: int, hot_users: list[int]
) -> DataFrame:
    """Aggregate the ``offers`` arrays into a ``score`` per user and movie, exploding them only after the shuffle."""
    if hot_users:
        # Hot users are salted by movie, so their candidates must be shuffled individually.
        singletons = transform("offers", lambda candidate: array(candidate))
        batches = when(xxhash64("user_id").isin(hot_users), singletons).otherwise(
            array("offers")
        )
        candidates_df = candidates_df.withColumn("offers", explode(batches))
    candidates_df = candidates_df.withColumn("first_id", col("offers")[0]["movie_id"])
    partitioned_df, keys = SaltedRows(
        candidates_df, ["user_id"], ["first_id"], hot_users
    ).gathered(n_candidates)
    score = F.min("n_ratings") * (1 + AFFINITY_WEIGHT * F.round(F.sum("similarity"), 9))
    return (
        partitioned_df.select(*keys, inline("offers"))
        .groupBy(*keys, "movie_id")
        .agg(score.alias("score"))
    )


def recommend(train_df: DataFrame, users_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` unrated movies for each ``user_id``, given their training rating count in ``n_train``.

    A movie's score is its rating count, boosted by its similarity to each film the user liked. Movies with
    no such similarity stay in popularity order. The exact top ``n`` are therefore among the similar films
    and the most popular ones, so no other movies need to be scored.
    """
    counts_df = train_df.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    ranking_df, hot_movies = materialize_counts(
        with_position(counts_df, [desc("n_ratings"), "movie_id"]),
        ["movie_id"],
        "n_ratings",
    )

    candidate = struct("movie_id", "n_ratings", "similarity")
    is_liked = col("rating") >= MIN_FAN_RATING
    n_rated, n_similar_candidates = train_df.agg(
        count("*"), NUM_SIMILAR_FILMS * count_if(is_liked)
    ).first()
    rank_cutoff = col("n_train") + n
    n_ranks, max_cutoff = (
        value or 0
        for value in users_df.agg(F.sum(rank_cutoff), F.max(rank_cutoff)).first()
    )
    hot_users = find_hot_keys(train_df, ["user_id"])

    popularity_df = ranking_df.select(col("movie_id").alias("other_id"), "n_ratings")
    neighbors_df = find_similar_films(train_df, NUM_SIMILAR_FILMS)
    similar_df = join_skewed(
        neighbors_df,
        popularity_df,
        ["other_id"],
        spread_by=["movie_id"],
        hot=hot_movies,
    )
    similar_df = similar_df.selectExpr(
        "movie_id AS liked_id", "other_id AS movie_id", "n_ratings", "similarity"
    )
    similar_df = materialize(
        similar_df.groupBy("liked_id")
        .agg(collect_list(candidate))
        .toDF("movie_id", "offers")
    )
    liked_df = SaltedRows(
        train_df.filter(is_liked), ["user_id"], ["movie_id"], hot_users
    ).join(users_df, "left_semi")
    similar_candidates_df = SaltedRows(
        liked_df, ["movie_id"], ["user_id"], hot_movies
    ).join(similar_df, n_rows=n_similar_candidates)

    user_ranks_df = _get_popularity_ranks(users_df, n, n_ranks)
    top_movies_df = ranking_df.filter(col("position") < max_cutoff)
    if can_broadcast(max_cutoff):
        popular_candidates_df = user_ranks_df.join(broadcast(top_movies_df), "position")
    else:
        popular_candidates_df = SaltedRows(
            user_ranks_df, ["position"], ["user_id"]
        ).join(top_movies_df, n_rows=n_ranks)
    # Add already-rated movies with zero popularity, so the scoring shuffle also marks them for exclusion.
    baseline_df = popular_candidates_df.select(
        "user_id", "movie_id", "n_ratings"
    ).union(train_df.select("user_id", "movie_id", lit(0)))
    candidates_df = baseline_df.withColumn("similarity", lit(0.0)).select(
        "user_id", array(candidate).alias("offers")
    )
    scored_df = _aggregate_scores(
        candidates_df.union(similar_candidates_df.select(*candidates_df.columns)),
        n_ranks + n_rated + n_similar_candidates,
        hot_users,
    )
    top_n_df = top_n_per_key(
        scored_df.filter(col("score") > 0), ["user_id"], [desc("score"), "movie_id"], n
    )
    return top_n_df.select("user_id", "place", "movie_id", "score")
