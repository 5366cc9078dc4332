"""Film scores computed from each user's current rating of each film."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    percentile,
    sqrt,
    try_divide,
)

from reelmill.operators.dedup import top_n_per_key
from reelmill.operators.memberships import held_memberships, solve_linear_system
from reelmill.operators.skew import materialize_counts
from reelmill.workspace import materialize, materialize_with_metrics


def summarize_ratings(films: DataFrame, current_ratings: DataFrame) -> DataFrame:
    """Return each film's rater count, mean, median and standard deviation, alongside the catalog's vote average.

    Ratings are pre-aggregated to counts per value, so the median processes at most ten rows per film.
    """
    rating, n = col("rating"), col("count")
    mean = F.sum(rating * n) / F.sum(n)
    sum_squared_deviations = F.sum(rating * rating * n) - mean * F.sum(rating * n)
    statistics = (
        current_ratings.groupBy("movie_id", "rating")
        .count()
        .groupBy(col("movie_id").alias("id"))
        .agg(
            F.sum(n).alias("n_users"),
            mean.alias("mean_rating"),
            percentile(rating, 0.5, n).alias("median_rating"),
            sqrt(try_divide(sum_squared_deviations, F.sum(n) - 1)).alias("std_rating"),
        )
    )
    return (
        films.select("id", "title", "vote_average")
        .join(statistics, "id", "left")
        .fillna(0, ["n_users"])
    )


def rank_films_by_genre(
    genres: DataFrame, current_ratings: DataFrame, n: int = 10, prior_votes: int = 25
) -> DataFrame:
    """Return the top ``n`` films per genre by Bayesian average, adding ``prior_votes`` votes at the global mean."""
    per_movie, metrics = materialize_with_metrics(
        current_ratings.groupBy("movie_id").agg(
            count("*").alias("n_users"), F.sum("rating").alias("points")
        ),
        mean=F.sum("points") / F.sum("n_users"),
    )
    score = (col("points") + prior_votes * (metrics["mean"] or 0.0)) / (
        col("n_users") + prior_votes
    )
    candidates = genres.join(per_movie, "movie_id").select(
        explode("genres").alias("genre"),
        col("movie_id").alias("id"),
        "n_users",
        score.alias("score"),
    )
    ranked = top_n_per_key(candidates, ["genre"], [desc("score"), "id"], n)
    return ranked.select("genre", "place", "id", "n_users", "score")


def compute_debiased_scores(
    current_ratings: DataFrame, shrinkage: float = 10.0, max_error: float = 0.0004
) -> DataFrame:
    """Compute each movie's score corrected for user bias, to within ``max_error`` rating points.

    A rating is modelled as the global mean plus a user bias and a movie bias, fitted by ridge regression.
    The optimal user bias has a closed form in terms of the movie biases. Substituting it leaves a linear
    system with one equation per movie, in which movies rated by the same user are coupled.
    """
    ratings = materialize(
        current_ratings.select(
            col("movie_id").alias("item"), col("user_id").alias("group"), "rating"
        )
    )
    n, rating_sum = col("n"), col("points")
    agg_exprs = [count("*").alias("n"), F.sum("rating").alias("points")]
    movies, metrics = materialize_with_metrics(
        ratings.groupBy("item").agg(*agg_exprs), mean=F.sum(rating_sum) / F.sum(n)
    )
    users, hot_users = materialize_counts(
        ratings.groupBy("group").agg(*agg_exprs), ["group"], "n"
    )
    users = users.withColumn("weight", 1 / (n + shrinkage))
    global_mean = metrics["mean"] or 0.0
    residual_sum = rating_sum - n * global_mean

    with held_memberships(ratings, hot_users) as memberships:
        user_terms = (
            memberships.by_group.join(users)
            .groupBy("item")
            .agg(
                F.sum("weight").alias("weights"),
                F.sum(col("weight") * residual_sum).alias("generosity"),
            )
        )
        equations = movies.join(user_terms, "item").select(
            "item",
            n.alias("n_users"),
            (rating_sum / n).alias("mean_rating"),
            (n + shrinkage - col("weights")).alias("diagonal"),
            (residual_sum - col("generosity")).alias("target"),
            # Scale by the row's diagonal dominance margin, which bounds the error of the solution.
            (max_error * shrinkage * (1 + col("weights"))).alias("tolerance"),
        )
        solved = solve_linear_system(memberships, users, materialize(equations))
    score = global_mean + col("solution")
    return solved.select(
        col("item").alias("movie_id"), "n_users", "mean_rating", score.alias("score")
    )
