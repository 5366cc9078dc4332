"""Chronological filmographies of directors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lag, try_divide, when

from reelmill.operators.ordering import with_position
from reelmill.operators.skew import join_skewed
from reelmill.plans.movies.finances import deduplicate_movies
from reelmill.plans.people.credits import explode_credits
from reelmill.plans.ratings.validity import RATING_SCALE
from reelmill.workspace import materialize


def _aggregate_prior_releases(director_films: DataFrame) -> DataFrame:
    """Compute the days since the previous release and the mean prior revenue, per person and release date.

    Rows are pre-aggregated by date, so each window partition has at most one row per calendar day.
    """
    known_revenue = when(col("revenue") > 0, col("revenue"))
    daily_totals = director_films.groupBy("person", "release_date").agg(
        F.min("imdb_id").alias("first_of_day"),
        F.sum(known_revenue).alias("takings"),
        count(known_revenue).alias("n"),
    )
    person_window = Window.partitionBy("person").orderBy("release_date")
    prior_window = person_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_totals.select(
        "person",
        "release_date",
        "first_of_day",
        datediff("release_date", lag("release_date").over(person_window)).alias("gap"),
        try_divide(
            F.sum("takings").over(prior_window), F.sum("n").over(prior_window)
        ).alias("earlier_mean_revenue"),
    )


def build_track_records(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number each director's dated movies in release order, adding mean rating and mean revenue of earlier films."""
    dated_movies = deduplicate_movies(movies).filter(col("release_date").isNotNull())
    films = materialize(
        dated_movies.select(
            "imdb_id", "kaggle_id", "release_date", "revenue", "director"
        )
    )
    valid_ratings = ratings.filter(
        col("user_id").isNotNull() & col("rating").isin(*RATING_SCALE)
    )
    mean_ratings = valid_ratings.groupBy(col("movie_id").alias("kaggle_id")).agg(
        avg("rating").alias("mean_rating")
    )
    film_metrics = join_skewed(
        films, mean_ratings, ["kaggle_id"], "left", spread_by=["imdb_id"]
    )
    director_films = materialize(
        explode_credits(films, ("director",))
        .select("person", "imdb_id", "release_date")
        .join(film_metrics.select("imdb_id", "revenue", "mean_rating"), "imdb_id")
    )
    ranked = with_position(director_films, ["release_date", "imdb_id"], by=["person"])
    history = join_skewed(
        ranked,
        _aggregate_prior_releases(director_films),
        ["person", "release_date"],
        spread_by=["imdb_id"],
    )
    return history.select(
        "person",
        "imdb_id",
        (col("position") + 1).cast("int").alias("film_no"),
        "release_date",
        when(col("imdb_id") == col("first_of_day"), col("gap"))
        .otherwise(0)
        .alias("days_since_previous"),
        "revenue",
        "earlier_mean_revenue",
        "mean_rating",
    )
