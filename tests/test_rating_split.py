"""Tests for the train/test split that holds out each user's latest rating."""

import random

import pytest

from reelmill.operators import skew
from reelmill.plans.learning.queries import predict_held_out_ratings
from reelmill.plans.learning.splits import MIN_RATINGS, hold_out_latest
from reelmill.sources.tables import SCHEMAS
from tests.support import assert_same_rows, create_df


def generate_rating_log(ratings_per_user: list[int]) -> list[tuple]:
    """Generate ratings that include repeated user-movie pairs and many tied timestamps."""
    rng = random.Random(0)
    users = (
        user
        for user, n_ratings in enumerate(ratings_per_user)
        for _ in range(n_ratings)
    )
    return [
        (user, rng.randrange(60), rng.randint(1, 10) / 2, rng.randint(1, 4))
        for user in users
    ]


@pytest.mark.parametrize("hot_rows", [5_000, 3], ids=["even", "with_busy_users"])
def test_holds_out_only_latest_rating_per_active_user(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    rows = generate_rating_log([1, 2, 4, 5, 6, 30, 100])
    expected_train = []
    expected_test = []
    rows_by_time = sorted(rows, key=lambda row: row[::-1])
    for user in range(7):
        latest = {
            movie: (time, rating)
            for user_id, movie, rating, time in rows_by_time
            if user_id == user
        }
        user_rows = [
            (user, movie, latest[movie][1])
            for movie in sorted(latest, key=lambda key: (latest[key][0], key))
        ]
        if len(user_rows) >= MIN_RATINGS:
            expected_test.append((*user_rows.pop(), len(user_rows)))
        expected_train += user_rows
    split = hold_out_latest(create_df(spark, rows, SCHEMAS["ratings"]))
    assert_same_rows(split.train.collect(), expected_train)
    assert_same_rows(split.test.collect(), expected_test)


def test_predictions_materialize_ratings_once_and_match_without_broadcast(
    spark, tmp_path, monkeypatch, stored_steps
):
    rows = generate_rating_log([30] * 20)
    create_df(spark, rows, SCHEMAS["ratings"]).write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    broadcast_rows = sorted(predict_held_out_ratings(spark, str(tmp_path)).collect())
    assert sum(step.n_rows > len(rows) / 2 for step in stored_steps) == 1

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    shuffle_rows = sorted(predict_held_out_ratings(spark, str(tmp_path)).collect())
    assert [row.predicted for row in shuffle_rows] == pytest.approx(
        [row.predicted for row in broadcast_rows], abs=1e-5
    )
