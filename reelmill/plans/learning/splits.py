"""Train/test splits for the models."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when, year

from reelmill.operators.skew import SaltedRows
from reelmill.plans.ratings.validity import get_latest_ratings
from reelmill.workspace import materialize

# Films released in or after this year are held out for testing.
FIRST_TEST_YEAR = 2018
# Users with at least this many ratings have their latest rating held out.
MIN_RATINGS = 5


def split_by_release(has_label: Column, unlabelled: str = "missing") -> Column:
    """Return ``test`` for recent labelled films, ``train`` for older or undated ones, and ``unlabelled`` otherwise."""
    is_recent = year("release_date") >= FIRST_TEST_YEAR
    return when(~has_label, unlabelled).when(is_recent, "test").otherwise("train")


class HoldoutSplit(NamedTuple):
    train: DataFrame
    test: DataFrame


def _mark_latest_ratings(
    ratings_df: DataFrame, keys: list[str], weight: Column
) -> DataFrame:
    """Set ``n`` to the key's total weight on its latest rating. Other rows get null ``n`` and ``rated_epoch``."""
    latest_first = Window.partitionBy(*keys).orderBy(
        desc("rated_epoch"), desc("movie_id")
    )
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = ratings_df.withColumns(
        {"place": row_number().over(latest_first), "n": F.sum(weight).over(full_window)}
    )
    latest_only_cols = (
        when(col("place") == 1, col(name)).alias(name) for name in ("rated_epoch", "n")
    )
    return ranked_df.select("user_id", "movie_id", "rating", *latest_only_cols)


def hold_out_latest(ratings_df: DataFrame) -> HoldoutSplit:
    """Deduplicate the ratings and hold out each active user's latest, breaking ties by highest movie id.

    Test rows include ``n_train``, the user's number of training ratings. The full ratings log is shuffled and
    materialized only once. Hot users are salted across tasks, and the latest ratings per salt are then compared.
    """
    partitioned_df, keys = SaltedRows(ratings_df, ["user_id"], ["movie_id"]).gathered(
        ratings_df.count()
    )
    current_df = materialize(
        _mark_latest_ratings(get_latest_ratings(partitioned_df, keys), keys, lit(1))
    )
    n = col("n")
    columns = ["user_id", "movie_id", "rating"]
    candidates_df = materialize(
        _mark_latest_ratings(current_df.filter(n.isNotNull()), ["user_id"], n)
    )
    train_df = current_df.filter(n.isNull()).union(
        candidates_df.filter(n.isNull() | (n < MIN_RATINGS))
    )
    return HoldoutSplit(
        train_df.select(*columns),
        candidates_df.filter(n >= MIN_RATINGS).select(
            *columns, (n - 1).alias("n_train")
        ),
    )
