"""Test row positions, slicing and sampling against plain Python sorting."""

import random
from functools import reduce
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from reelmill.operators import ordering
from reelmill.operators.intervals import merge_intervals
from tests.support import assert_same_rows, create_df, run_concurrently


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_span_partitions(spark, by):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), n, rng.randrange(9))
        for n in range(300)
    ]
    df = create_df(spark, rows, "key string, n int, weight int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual_totals = ordering.with_running_total(
            df, [desc("n")], col("weight"), "before", by, "total"
        ).collect()
        actual_positions = ordering.with_position(
            df, [desc("n")], by=by, total="size"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    expected_totals, expected_positions = [], []
    for key in {row[0] for row in rows} if by else [None]:
        group = [row for row in reversed(rows) if not by or row[0] == key]
        prefix_sums = list(accumulate((row[2] for row in group), initial=0))
        expected_totals += [
            (*row, prefix_sum, prefix_sums[-1])
            for row, prefix_sum in zip(group, prefix_sums)
        ]
        expected_positions += [
            (*row, position, len(group)) for position, row in enumerate(group)
        ]
    assert_same_rows(actual_totals, expected_totals)
    assert_same_rows(actual_positions, expected_positions)


@pytest.mark.parametrize("top_k_rows", [0, 1000])
def test_slices(spark, monkeypatch, top_k_rows):
    monkeypatch.setattr(ordering, "TOP_K_ROWS", top_k_rows)
    df = spark.range(0, 60, 3, numPartitions=4)
    assert_same_rows(ordering.head_rows(df, "id", 2).collect(), [(0, 0), (1, 3)])
    assert_same_rows(ordering.tail_rows(df, "id", 2).collect(), [(18, 54), (19, 57)])
    assert_same_rows(ordering.slice_rows(df, "id", 19, 25).collect(), [(19, 57)])
    assert ordering.slice_rows(df, "id", 30, 35).isEmpty()
    assert ordering.tail_rows(df, "id", 50).count() == 20
    assert ordering.sample_rows(df, "id", 50, seed=1).count() == 20


def test_sample_depends_only_on_seed_and_keys(spark):
    df = spark.range(100, numPartitions=1)
    sample = ordering.sample_rows(df, "id", 5, seed=3).collect()
    assert len(set(sample)) == 5
    assert_same_rows(
        ordering.sample_rows(df.repartition(7), "id", 5, seed=3).collect(), sample
    )
    assert set(ordering.sample_rows(df, "id", 5, seed=4).collect()) != set(sample)


def test_samples_are_uniformly_distributed(spark):
    df = spark.range(100, numPartitions=1)
    futures = run_concurrently(
        lambda seed: ordering.sample_rows(df, "id", 5, seed), range(200)
    )
    sampled_keys = [
        key for future in futures.values() for key in future.result()["id"].to_pylist()
    ]
    assert len(set(sampled_keys)) == 100
    assert 0.4 <= sum(key < 50 for key in sampled_keys) / len(sampled_keys) <= 0.6


def test_sessionization_is_independent_of_batching(spark):
    rng = random.Random(2)
    events = [(rng.choice([1, 1, 2]), rng.randrange(-400, 400)) for _ in range(150)]
    expected = []
    for user, time in sorted(events):
        if expected and expected[-1][0] == user and time - expected[-1][2] <= 10:
            expected[-1] = (user, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((user, time, time, 1))

    def sessionize(intervals_df: DataFrame) -> DataFrame:
        return merge_intervals(intervals_df, "user", "first", "last", 10, ["n"])

    intervals = [(user, time, time, 1) for user, time in events]
    batches = [
        sessionize(
            create_df(spark, intervals[i::3], "user int, first int, last int, n int")
        )
        for i in range(3)
    ]
    assert_same_rows(sessionize(reduce(DataFrame.union, batches)).collect(), expected)
