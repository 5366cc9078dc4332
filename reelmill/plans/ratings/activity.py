"""Time series of valid ratings. Window functions run over monthly or daily aggregates, never individual ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    floor,
    greatest,
    hll_union_agg,
    lit,
    month,
    trunc,
    unix_date,
    year,
)

from reelmill.functions.casts import epoch_to_date
from reelmill.functions.dates import decade_of
from reelmill.operators.sketches import estimate_distinct_count, distinct_sketch
from reelmill.operators.skew import join_skewed
from reelmill.plans.catalog.lists import explode_with_total, genres_or_default


def rated_day() -> Column:
    """Return the UTC date of a rating."""
    return epoch_to_date(col("rated_epoch"))


def _rating_count_and_sum() -> list[Column]:
    return [count("*").alias("n"), F.sum("rating").alias("points")]


def build_monthly_timeline(
    valid_ratings: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Aggregate deduplicated ratings by movie and month, with cumulative and trailing averages."""
    grouped = valid_ratings.distinct().groupBy(
        "movie_id", trunc(rated_day(), "month").alias("month")
    )
    monthly = grouped.agg(*_rating_count_and_sum()).withColumn(
        "month_no", year("month") * 12 + month("month")
    )
    movie_window = Window.partitionBy("movie_id").orderBy("month_no")
    running_window = movie_window.rangeBetween(Window.unboundedPreceding, 0)
    trailing_window = movie_window.rangeBetween(1 - trailing_months, 0)
    return monthly.select(
        "movie_id",
        "month",
        "n",
        (col("points") / col("n")).alias("mean_rating"),
        F.sum("n").over(running_window).alias("running_n"),
        (F.sum("points").over(running_window) / F.sum("n").over(running_window)).alias(
            "running_mean"
        ),
        (
            F.sum("points").over(trailing_window) / F.sum("n").over(trailing_window)
        ).alias("trailing_mean"),
    )


def aggregate_by_film_age(films: DataFrame, valid_ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by release decade and whole years since release. Pre-release ratings get age -1."""
    daily = valid_ratings.groupBy(
        col("movie_id").alias("id"), rated_day().alias("day")
    ).agg(*_rating_count_and_sum())
    with_release_date = daily.join(films.select("id", "release_date").dropna(), "id")
    age = greatest(floor(datediff("day", "release_date") / 365), lit(-1)).cast("int")
    return with_release_date.groupBy(
        decade_of(col("release_date")).alias("decade"), age.alias("age_years")
    ).agg(
        F.sum("n").alias("n_ratings"),
        count_distinct("id").alias("n_films"),
        (F.sum("points") / F.sum("n")).alias("mean_rating"),
    )


def _count_single_movie_raters(valid_ratings: DataFrame) -> DataFrame:
    """Count the users per movie and day who never rated any other movie."""
    users = valid_ratings.groupBy("user_id").agg(
        (F.min("movie_id") == F.max("movie_id")).alias("is_one_off")
    )
    one_off_ratings = join_skewed(
        valid_ratings, users.filter("is_one_off"), ["user_id"], "left_semi"
    )
    return one_off_ratings.groupBy("movie_id", rated_day().alias("day")).agg(
        count_distinct("user_id").alias("n_one_off")
    )


def detect_bursts(
    valid_ratings: DataFrame,
    min_users: int = 10,
    factor: int = 5,
    lookback_days: int = 28,
) -> DataFrame:
    """Find days when a movie's rater count reached both ``min_users`` and ``factor`` times its trailing daily average."""
    daily = (
        valid_ratings.distinct()
        .groupBy("movie_id", rated_day().alias("day"))
        .agg(
            count_distinct("user_id").alias("n_users"),
            avg("rating").alias("mean_rating"),
        )
    )
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily.withColumn(
        "n_before", coalesce(F.sum("n_users").over(lookback_window), lit(0))
    )
    n_users = col("n_users")
    bursts = with_baseline.filter(
        (n_users >= min_users) & (lookback_days * n_users >= factor * col("n_before"))
    )
    return bursts.join(
        _count_single_movie_raters(valid_ratings), ["movie_id", "day"], "left"
    ).select(
        "movie_id",
        "day",
        "n_users",
        "n_before",
        "mean_rating",
        coalesce("n_one_off", lit(0)).alias("n_one_off"),
    )


def build_audience_sketches(genres: DataFrame, valid_ratings: DataFrame) -> DataFrame:
    """Build rating counts and mergeable HyperLogLog sketches of users per genre and year, with all-genre totals."""
    per_movie = valid_ratings.groupBy("movie_id", year(rated_day()).alias("year")).agg(
        count("*").alias("n"), distinct_sketch(col("user_id")).alias("users")
    )
    with_genre = per_movie.join(genres, "movie_id", "left").withColumn(
        "genre", explode_with_total(genres_or_default(col("genres")))
    )
    return with_genre.groupBy("genre", "year").agg(
        F.sum("n").alias("n"), hll_union_agg("users").alias("users")
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Merge one or more ``build_audience_sketches`` outputs into distinct user estimates per year and for all years."""
    with_totals = sketches.withColumn(
        "year", explode_with_total(array(col("year").cast("string")))
    )
    return with_totals.groupBy("genre", "year").agg(
        F.sum("n").alias("n_ratings"),
        estimate_distinct_count("users", "n").alias("approx_users"),
    )
