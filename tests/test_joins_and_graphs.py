"""Test skew-resistant joins and graph operators against brute force, with hot-key and large-group handling forced."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from reelmill.operators import near_text, skew
from reelmill.operators.components import connected_components
from reelmill.operators.networks import compute_shortest_distances, pagerank
from reelmill.operators.overlap import Overlaps
from reelmill.operators.skew import join_skewed
from reelmill.plans.ratings.scores import compute_debiased_scores
from reelmill.plans.ratings.similarity import find_similar_films
from reelmill.workspace import materialize
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_random_groups(
    seed: int, sizes: list[int], n_items: int
) -> list[list[int]]:
    rng = random.Random(seed)
    return [rng.sample(range(n_items), size) for size in sizes]


def create_members_df(spark, groups: list[list[int]]):
    rows = [
        (item, group_id, 10 * group_id)
        for group_id, group in enumerate(groups)
        for item in group
    ]
    return create_df(spark, rows, "item int, group int, year int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("spread_by", [[], ["n"]])
def test_salted_join_equals_plain_join(spark, how, spread_by):
    keys = [1] * 30 + [None] * 5 + [2, 3] + [4] * 9
    skewed_df = create_df(
        spark, [(key, n // 2) for n, key in enumerate(keys)], "key int, n int"
    )
    lookup_df = create_df(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")],
        "key int, label string",
    )
    joined_df = join_skewed(skewed_df, lookup_df, ["key"], how, spread_by=spread_by)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, ["key"], how).collect()
    )


def test_salting_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "SALTS", 256)
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = join_skewed(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], spread_by=["id"]
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id(), "count").collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes.values()) == 30_000
    assert max(partition_sizes.values()) < 1.2 * 30_000 / 8


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        join_skewed(
            create_df(spark, [(1,)] * 5, "key int"),
            create_df(spark, [(1,)], "key bigint"),
            ["key"],
        )


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_overlap_join_finds_every_pair(spark, min_shared):
    groups = generate_random_groups(
        min_shared, [30, 25, 20, 20, 12, 5, *[4] * 15, 1], n_items=30
    )
    years_by_pair = defaultdict(list)
    for group_id, group in enumerate(groups):
        for pair in combinations(sorted(group), 2):
            years_by_pair[pair].append(10 * group_id)
    expected = [
        (*pair, len(years), min(years), max(years))
        for pair, years in years_by_pair.items()
        if len(years) >= min_shared
    ]
    pairs_df = Overlaps(
        create_members_df(spark, groups), min_shared, mark="year"
    ).all_pairs()
    assert_same_rows(
        pairs_df.select("item_a", "item_b", "n_shared", "least", "greatest").collect(),
        expected,
    )


def test_overlap_join_avoids_pair_explosion_on_large_group(spark):
    items_df = spark.range(200_000).toDF("item")
    large_group_df = items_df.withColumn("group", lit(0))
    small_group_df = items_df.filter(col("item") < 3).withColumn("group", lit(1))
    pairs_df = Overlaps(
        materialize(large_group_df.union(small_group_df)), min_shared=2
    ).all_pairs()
    assert_same_rows(
        pairs_df.select("item_a", "item_b", "n_shared").collect(),
        [(0, 1, 2), (0, 2, 2), (1, 2, 2)],
    )


def create_fully_overlapping_groups(spark, n_items: int):
    """Return membership rows for three groups that each contain every item."""
    return spark.range(3 * n_items).selectExpr("id div 3 AS item", "id % 3 AS group")


def to_liked_ratings(members_df):
    return members_df.selectExpr(
        "item AS movie_id", "group AS user_id", "5.0 AS rating"
    )


def test_similar_films_top_ten_is_exact_for_fully_overlapping_users(spark):
    similar_df = find_similar_films(
        to_liked_ratings(create_fully_overlapping_groups(spark, 20_000))
    )
    is_correct = (
        "other_id = place - int(place <= movie_id) AND n_shared = 3 AND similarity = 1"
    )
    assert similar_df.groupBy(expr(is_correct)).count().collect() == [(True, 200_000)]


def test_similar_films_match_brute_force_jaccard(spark):
    groups = generate_random_groups(9, [60, 60, 55, 40, *[4] * 40], n_items=60)
    users_by_film = [
        {user for user, group in enumerate(groups) if film in group}
        for film in range(60)
    ]
    expected = []
    for film, users in enumerate(users_by_film):
        scores = [
            (
                len(users & other_users) / len(users | other_users),
                -other,
                len(users & other_users),
            )
            for other, other_users in enumerate(users_by_film)
        ]
        top_scores = sorted(
            (score for score in scores if score[2] >= 3 and -score[1] != film),
            reverse=True,
        )[:3]
        expected += [
            (film, rank, -other, n, similarity)
            for rank, (similarity, other, n) in enumerate(top_scores, start=1)
        ]
    assert_same_rows(
        find_similar_films(
            to_liked_ratings(create_members_df(spark, groups)), n=3
        ).collect(),
        expected,
    )


def test_pagerank_avoids_pair_explosion_on_repeated_large_groups(spark):
    scores_df = (
        pagerank(materialize(create_fully_overlapping_groups(spark, 20_000)))
        .select("n_neighbours", F.round("score", 6))
        .distinct()
    )
    assert scores_df.collect() == [(19_999, 1.0)]


def test_pagerank_counts_each_neighbour_once(spark):
    groups = [
        *generate_random_groups(5, [14, 12, 3, 3, 3, 2], n_items=16),
        [20, 21],
        [20, 21],
        [22],
    ]
    adjacency = np.zeros((23, 23))
    for group in groups:
        for a, b in combinations(group, 2):
            adjacency[a, b] = adjacency[b, a] = 1
    degrees = adjacency.sum(axis=0)
    expected_scores = np.linalg.solve(
        np.eye(23) - 0.85 * adjacency / np.maximum(degrees, 1), np.full(23, 0.15)
    )

    actual = pagerank(create_members_df(spark, groups)).collect()
    assert {row.item: row.n_neighbours for row in actual} == {
        item: n for item, n in enumerate(degrees) if n
    }
    assert [row.score for row in actual] == pytest.approx(
        [expected_scores[row.item] for row in actual], rel=0.01
    )


def test_shortest_distances_follow_chain_and_exclude_unreachable_nodes(spark):
    groups = [list(range(10)), *([n, n + 1] for n in range(9, 13)), [50, 51]]
    distances_df = compute_shortest_distances(
        create_members_df(spark, groups), create_df(spark, [(0,)], "item int")
    )
    assert_same_rows(
        distances_df.collect(),
        [(0, 0), *((n, 1) for n in range(1, 10)), *((n, n - 8) for n in range(10, 14))],
    )


def test_connected_components_of_chain_star_and_isolated_node(spark):
    edges = [
        *((n, n + 1) for n in range(200)),
        *((1000, n) for n in range(1001, 1050)),
        (5000, 5000),
        (1, 0),
    ]
    components = defaultdict(list)
    for row in connected_components(create_df(spark, edges, "a int, b int")).collect():
        components[row.component].append(row.node)
    assert sorted(map(sorted, components.values())) == [
        list(range(201)),
        list(range(1000, 1050)),
        [5000],
    ]


def test_debiased_scores_match_ridge_regression(spark):
    rng = random.Random(3)
    pairs = [
        pair
        for pair in product(range(60), range(12))
        if pair[1] == 0 or rng.random() < 0.5
    ]
    ratings = np.array(
        [
            min(5, 0.5 + user % 3 + movie % 4 / 2 + rng.randrange(3) / 2)
            for user, movie in pairs
        ]
    )
    design = np.zeros((len(pairs), 72))
    for index, (user, movie) in enumerate(pairs):
        design[index, [movie, 12 + user]] = 1
    biases = np.linalg.solve(
        design.T @ design + 10 * np.eye(72), design.T @ (ratings - ratings.mean())
    )

    rows = [(*pair, rating) for pair, rating in zip(pairs, ratings)]
    scores_df = compute_debiased_scores(
        create_df(spark, rows, "user_id int, movie_id int, rating double")
    ).orderBy("movie_id")
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        ratings.mean() + biases[:12], abs=0.0004
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_segments", [2, 64])
def test_one_edit_join_finds_every_pair(spark, monkeypatch, max_segments):
    monkeypatch.setattr(near_text, "MAX_SEGMENTS", max_segments)
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("a\U00020000", repeat=length)
    ]
    expected = [
        (a, b, edit_distance(a, b))
        for a, b in product(texts, texts)
        if edit_distance(a, b) <= 1
    ]
    df = create_df(spark, [(text,) for text in [*texts, *texts, None]], "a string")
    assert_same_rows(
        near_text.find_pairs_within_one_edit(df, df.toDF("b")).collect(), expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_solver_prunes_unused_columns_with_or_without_broadcast(
    spark, monkeypatch, stored_steps, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        (0, 0, 5.0),
        (0, 1, 3.0),
        (1, 0, 4.0),
        (1, 1, 1.0),
        (1, 2, 0.5),
        (2, 2, 2.0),
    ]
    design = np.array(
        [
            [column in (movie, 3 + user) for column in range(6)]
            for user, movie, _ in rows
        ],
        float,
    )
    ratings = np.array([row[2] for row in rows])
    biases = np.linalg.solve(
        design.T @ design + 10 * np.eye(6), design.T @ (ratings - ratings.mean())
    )

    actual = sorted(
        compute_debiased_scores(
            create_df(spark, rows, "user_id int, movie_id int, rating double")
        ).collect()
    )
    assert [row[:3] for row in actual] == [(0, 2, 4.5), (1, 2, 2.0), (2, 2, 1.25)]
    assert [row.score for row in actual] == pytest.approx(
        ratings.mean() + biases[:3], abs=0.0004
    )
    assert {
        "mean_rating" in step.types for step in stored_steps if "residual" in step.types
    } == {False}


def test_pagerank_materializes_names_once_and_iterates_on_numeric_ids(
    spark, stored_steps
):
    rows = [
        ("Ann", "tt1"),
        ("Bob", "tt1"),
        ("Ann", "tt2"),
        ("Bob", "tt2"),
        ("Bob", "tt3"),
        ("Cy", "tt3"),
    ]
    actual = sorted(
        pagerank(create_df(spark, rows, "item string, group string")).collect()
    )
    assert [row[:2] for row in actual] == [("Ann", 1), ("Bob", 2), ("Cy", 1)]
    assert [row.score for row in actual] == pytest.approx(
        [57 / 74, 108 / 74, 57 / 74], rel=0.01
    )
    assert sum(step.types.get("item") == "string" for step in stored_steps) == 1
