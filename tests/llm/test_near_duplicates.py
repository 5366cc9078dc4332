"""Test the Jaccard join, embedding deduplication and connected components against brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import buckets, components
from reelmill.llm.components import connected_components
from reelmill.llm.embedding_dedup import embedding_components
from reelmill.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_clusters,
    find_jaccard_pairs,
)
from reelmill.llm.lookups import CountedTable
from reelmill.llm.shingles import exact_jaccard, compute_minhashes
from tests.llm.texts import EDGE_CASE_ROWS, documents, apply_random_edits, prose, words
from tests.support import assert_same_rows, create_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int, digest string, vector string, id string"


def expected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def expected_components_and_degrees(nodes, edges) -> list[tuple]:
    component_ids = expected_components(nodes, edges)
    return [
        (node, component_ids[node], sum(node in edge for edge in edges))
        for node in nodes
    ]


def shingles(text: str) -> set:
    tokens = text.lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return a shuffled corpus of duplicate and near-duplicate texts.

    Covers exact duplicates, variants near the similarity threshold, a chain of overlapping texts,
    texts with a shared passage, and pairs with Jaccard similarity at and just below 0.8.
    """
    chain_words = words(5, 400)
    numbered_words = [f"w{n}" for n in range(200)]
    corpus = [prose(1, 150)] * 40 + [
        apply_random_edits(prose(1, 150), n, n % 5) for n in range(45)
    ]
    corpus += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)]
    corpus += [f"{prose(2, 60)}\n{prose(100 + n, 5 + n)}" for n in range(25)]
    corpus += [" ".join(numbered_words[:n]) for n in (104, 84, 83)] + [
        prose(3),
        prose(3).upper().replace(" ", " \t"),
    ]
    random.Random(0).shuffle(corpus)
    return corpus


def test_jaccard_clusters_and_degrees_match_brute_force(spark, texts, either_size):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    clusters_df = find_jaccard_clusters(documents(spark, list(enumerate(texts))))
    assert_same_rows(
        clusters_df.collect(), expected_components_and_degrees(range(len(texts)), edges)
    )


@pytest.fixture
def dealt(monkeypatch) -> list[int]:
    """Set the block size to 12 and record the number of rows each join assigns to tiles."""
    row_counts = []
    original_deal_into_tiles = buckets.deal_into_tiles

    def record_row_count(members):
        tiles_df = original_deal_into_tiles(members)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(buckets, "BLOCK_ITEMS", 12)
    monkeypatch.setattr(buckets, "deal_into_tiles", record_row_count)
    return row_counts


def test_dense_text_cluster_is_counted_without_all_pairs_join(spark, dealt):
    similar_texts = [f"{prose(1, 300)} visit{i % 600}" for i in range(650)]
    clusters_df = find_jaccard_clusters(
        documents(spark, list(enumerate(similar_texts)))
    )
    assert_same_rows(clusters_df.collect(), [(doc_id, 0, 649) for doc_id in range(650)])
    assert dealt[0] < 600


def test_dense_vector_cluster_is_counted_without_all_pairs_join(spark, dealt):
    similar_vectors = 1 + np.random.default_rng(0).standard_normal((600, 24)) * 1e-4
    components_df = embedding_components(
        create_df(
            spark, zip(range(600), similar_vectors.tolist(), [0] * 600), VECTOR_SCHEMA
        )
    )
    assert_same_rows(
        components_df.collect(),
        [(vec_id, 599, 0, vec_id == 0) for vec_id in range(600)],
    )
    assert dealt[0] < 600


def test_keeps_one_text_per_cluster_with_oversized_buckets(spark, texts, dealt):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    deduplicated_rows = drop_near_duplicates(
        documents(spark, list(enumerate(texts)))
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        set(expected_components(range(len(texts)), edges).values())
    )


def test_jaccard_pairs_use_first_occurrence_of_each_distinct_text(spark, texts):
    shingle_sets = {texts.index(text): shingles(text) for text in texts}
    pairs = [
        (a, b, jaccard(shingle_sets[a], shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    ]
    actual = find_jaccard_pairs(documents(spark, list(enumerate(texts)))).collect()
    assert_same_rows(actual, [pair for pair in pairs if pair[2] >= 0.8])
    assert min(row.jaccard for row in actual) == 0.8


def test_pruning_drops_dissimilar_pairs_and_keeps_all_similar_pairs(texts):
    config, batch, (a, b) = (
        SimilarityConfig(),
        pa.array(texts),
        np.triu_indices(len(texts), 1),
    )
    minhashes = compute_minhashes(batch, 5, config.n_values, seed=0)[0]
    shingle_sets = list(map(shingles, texts))
    exact = exact_jaccard(batch, a, b, 5)
    is_candidate = config.may_be_reached(minhashes, a, b)
    assert exact.tolist() == [
        jaccard(shingle_sets[i], shingle_sets[j]) for i, j in zip(a, b)
    ]
    assert np.abs((minhashes[a] == minhashes[b]).mean(axis=1) - exact).max() < 0.16
    assert is_candidate[exact >= 0.8].all() and not is_candidate[exact < 0.45].any()


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    assert SimilarityConfig().posteriors(32)[20] == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-6
    )


def test_handles_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, prose(1)),
        (21, apply_random_edits(prose(4, 60_000), 0, 50)),
    ]
    rows += [(22, "12  345 !?"), (23, "12 345"), (24, "")]
    singletons = [
        (doc_id, doc_id, 0) for doc_id in (7, -3, 2**62 + 1, None, 5, 10, 12, 23, 24)
    ]
    duplicates = [
        (None, 20, 1),
        (20, 20, 1),
        (5, 5, 1),
        (5, 5, 1),
        (11, 11, 1),
        (21, 11, 1),
        (9, 9, 1),
        (22, 9, 1),
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(find_jaccard_clusters(docs_df).collect(), singletons + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [row[:1] for row in singletons] + [(20,), (5,), (11,), (9,)],
    )


def test_handles_empty_input(spark):
    assert find_jaccard_clusters(documents(spark, [])).collect() == []
    assert embedding_components(create_df(spark, [], VECTOR_SCHEMA)).collect() == []


def test_embedding_components_match_brute_force(spark, either_size):
    rng = np.random.default_rng(0)
    centroid = rng.standard_normal(24)
    angles = np.arange(30) * 0.15
    cluster = (
        centroid + rng.standard_normal((70, 24)) * np.linalg.norm(centroid) * 0.029
    )
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)])
    vectors = np.vstack(
        [
            cluster,
            [cluster[0]] * 40,
            chain,
            rng.standard_normal((40, 24)),
            cluster[:10] * 3,
        ]
    )
    labels = [0] * 180 + [1] * 10
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        (a, b)
        for a, b in combinations(range(190), 2)
        if labels[a] == labels[b] and normalized[a] @ normalized[b] >= 0.98
    ]
    components_df = embedding_components(
        create_df(spark, zip(range(190), vectors.tolist(), labels), VECTOR_SCHEMA)
    )
    expected = [
        (node, degree, root, node == root)
        for node, root, degree in expected_components_and_degrees(range(190), edges)
    ]
    assert_same_rows(components_df.collect(), expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
        (23, [-1.0, -2.0], 0),
    ]
    duplicates = [
        (31, [1e300, 2e300], 0),
        (31, [1e300, 2e300], 0),
        (30, [1e-300, 2e-300], 0),
        (None, [1.0, 2.0], 0),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    assert_same_rows(
        embedding_components(
            create_df(spark, rows + duplicates, VECTOR_SCHEMA)
        ).collect(),
        expected,
    )


def test_connected_components_converge_over_multiple_rounds_on_chain_star_and_random_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(-1, n) for n in range(1000, 1300)]
        + [(2**63 - 1,) * 2]
    )
    edges += np.random.default_rng(0).integers(2000, 2400, (200, 2)).tolist()
    actual = dict(
        connected_components(
            CountedTable(create_df(spark, edges, "a bigint, b bigint"), len(edges))
        ).collect()
    )
    assert expected_components(actual, actual.items()) == expected_components(
        {n for edge in edges for n in edge}, edges
    )
    assert all(actual[a] == actual[b] for a, b in edges)
