"""Predict ratings from movie bias, user bias and ALS latent factors."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from reelmill.operators.ordering import with_running_total
from reelmill.operators.skew import (
    SaltedRows,
    can_broadcast,
    join_skewed,
    materialize_counts,
)
from reelmill.plans.ratings.validity import RATING_SCALE

# Biases are shrunk toward 0 as if there were this many extra ratings with zero residual.
SHRINKAGE = 3.0
# ALS processes all ratings for a user or movie in one task. Above this count, the id is split into several
# surrogate ids, each with a random subset of the ratings, and their latent factors are averaged afterwards.
RATINGS_PER_STAND_IN = 20_000
RATINGS_PER_BLOCK = 5_000_000


class _BiasIndex:
    """Bias terms for users or movies, along with the dense 32-bit surrogate ids that ALS requires.

    If ``may_broadcast`` is set, the index is broadcast when joined to the ratings, provided it is small enough.
    """

    def __init__(
        self,
        ratings: DataFrame,
        key: str,
        other_key: str,
        residual: Column,
        may_broadcast: bool = False,
    ):
        self._key, self._other_key = key, other_key
        self.offset = f"{key}_offset"
        self.number = f"{key}_number"
        self.tastes = f"{key}_tastes"
        n = count("*")
        biases_df = ratings.groupBy(key).agg(
            n.alias("_n"),
            (F.sum(residual) / (n + SHRINKAGE)).alias(self.offset),
            ceil(n / RATINGS_PER_STAND_IN).alias("_stand_ins"),
        )
        indexed_df = with_running_total(biases_df, [key], col("_stand_ins"), "_first")
        self._table, self._hot = materialize_counts(indexed_df, [key], "_n")
        n_ids, self._n_ratings = self._table.agg(count("*"), F.sum("_n")).first()
        self._is_broadcast = may_broadcast and can_broadcast(n_ids)

    def describe(self, pairs_df: DataFrame) -> DataFrame:
        """Add the bias and surrogate id to training ratings."""
        if self._is_broadcast:
            joined_df = pairs_df.join(broadcast(self._table), self._key)
        else:
            salted = SaltedRows(pairs_df, [self._key], [self._other_key], self._hot)
            joined_df = salted.join(self._table, n_rows=self._n_ratings)
        # Hashing on the user-movie pair keeps all surrogates connected, so their factors share one latent space.
        surrogate_id = col("_first") + pmod(
            F.hash(self._key, self._other_key), col("_stand_ins")
        )
        return joined_df.select(
            *pairs_df.columns, self.offset, surrogate_id.alias(self.number)
        )

    def with_tastes(
        self, pairs_df: DataFrame, factors_df: DataFrame, rank: int
    ) -> DataFrame:
        """Add each original id's bias and averaged latent factors. Cold-start ids get 0 and null respectively."""
        surrogate_ids = explode(
            sequence("_first", col("_first") + col("_stand_ins") - 1)
        )
        requested_df = self._table.join(
            pairs_df.select(self._key).distinct(), self._key, "left_semi"
        )
        surrogate_factors_df = requested_df.withColumn("id", surrogate_ids).join(
            factors_df, "id"
        )
        mean_factors = array(*(avg(col("features")[i]) for i in range(rank))).alias(
            self.tastes
        )
        model_params_df = surrogate_factors_df.groupBy(self._key).agg(
            F.min(self.offset).alias(self.offset), mean_factors
        )
        joined_df = join_skewed(
            pairs_df,
            model_params_df,
            [self._key],
            "left",
            spread_by=[self._other_key],
            hot=self._hot,
        )
        return joined_df.fillna({self.offset: 0.0})


def predict_ratings(
    train_df: DataFrame,
    pairs_df: DataFrame,
    rank: int = 4,
    max_iter: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Add a ``predicted`` rating, clamped to the rating scale, to each ``user_id`` and ``movie_id`` pair.

    The bias terms explain most of a rating. Matrix factorization then learns latent factors from the residuals.
    """
    n_train, global_mean = train_df.agg(count("*"), avg("rating")).first()
    if not n_train:
        return pairs_df.withColumn(
            "predicted", lit(sum(RATING_SCALE) / len(RATING_SCALE))
        )
    movie_index = _BiasIndex(
        train_df, "movie_id", "user_id", col("rating") - global_mean, may_broadcast=True
    )
    user_index = _BiasIndex(
        movie_index.describe(train_df),
        "user_id",
        "movie_id",
        col("rating") - global_mean - col(movie_index.offset),
    )
    baseline = global_mean + col(movie_index.offset) + col(user_index.offset)

    residuals_df = movie_index.describe(user_index.describe(train_df)).select(
        user_index.number,
        movie_index.number,
        (col("rating") - baseline).alias("residual"),
    )
    n_blocks = max(
        train_df.sparkSession.sparkContext.defaultParallelism,
        n_train // RATINGS_PER_BLOCK,
    )
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=0.1, seed=seed, checkpointInterval=5
    ).setNumBlocks(n_blocks)
    als.setUserCol(user_index.number).setItemCol(movie_index.number).setRatingCol(
        "residual"
    )
    model = als.fit(residuals_df)
    with_factors_df = user_index.with_tastes(
        movie_index.with_tastes(pairs_df, model.itemFactors, rank),
        model.userFactors,
        rank,
    )

    dot_product = sum(
        col(user_index.tastes)[i] * col(movie_index.tastes)[i] for i in range(rank)
    )
    predicted = baseline + coalesce(dot_product, lit(0.0))
    clamped = least(greatest(predicted, lit(RATING_SCALE[0])), lit(RATING_SCALE[-1]))
    return with_factors_df.select(*pairs_df.columns, clamped.alias("predicted"))
