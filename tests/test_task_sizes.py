"""Steps that expand their input scale by adding tasks, so the size of each task stays bounded."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from reelmill.operators import skew
from reelmill.operators.overlap import Overlaps
from reelmill.plans.learning.recommend import AFFINITY_WEIGHT, recommend
from reelmill.plans.ratings.similarity import MIN_FAN_RATING, find_similar_films
from tests.support import assert_same_rows, create_df


def count_rows_per_partition(df) -> list[int]:
    return list(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


def test_overlap_pairs_are_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    members_df = spark.range(4_000).selectExpr("id AS item", "id div 10 AS group")
    partition_sizes = count_rows_per_partition(Overlaps(members_df, min_shared=1).near)
    assert sum(partition_sizes) == 400 * 45
    assert max(partition_sizes) < 1_000


@pytest.mark.parametrize("hot_rows", [5_000, 30], ids=["even", "with_a_busy_user"])
def test_recommendations_are_exact_and_split_across_small_partitions(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    rng = random.Random(0)
    rating_counts = [35, *[5] * 120]
    ratings_by_user = [
        {movie: rng.choice([2.0, 5.0, 5.0]) for movie in rng.sample(range(40), n)}
        for n in rating_counts
    ]
    rows = [
        (user, *rating)
        for user, user_ratings in enumerate(ratings_by_user)
        for rating in user_ratings.items()
    ]
    train_df = create_df(spark, rows, "user_id bigint, movie_id bigint, rating double")
    popularity = Counter(row[1] for row in rows)
    similar_pairs = find_similar_films(train_df).collect()
    expected = []
    for user, user_ratings in enumerate(ratings_by_user):
        affinity = Counter()
        for pair in similar_pairs:
            affinity[pair.other_id] += pair.similarity * (
                user_ratings.get(pair.movie_id, 0) >= MIN_FAN_RATING
            )
        scores = {
            movie: n * (1 + AFFINITY_WEIGHT * round(affinity[movie], 9))
            for movie, n in popularity.items()
        }
        top_movies = sorted(
            scores.keys() - user_ratings.keys(),
            key=lambda movie: (-scores[movie], movie),
        )[:10]
        expected += [
            (user, rank, movie, scores[movie])
            for rank, movie in enumerate(top_movies, start=1)
        ]

    actual_df = recommend(
        train_df,
        create_df(spark, enumerate(rating_counts), "user_id bigint, n_train bigint"),
    )
    assert_same_rows(actual_df.collect(), expected)
    if hot_rows > max(rating_counts):
        assert len(count_rows_per_partition(actual_df)) > 15
