"""Near-duplicate vector detection by random-hyperplane LSH (Charikar, STOC 2002) with exact cosine verification."""

from collections.abc import Callable
from functools import lru_cache, partial
from math import acos, ceil, cos, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    greatest,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from reelmill.llm import buckets
from reelmill.llm.arrays import matrix_to_binary_array
from reelmill.llm.executors import Columns, map_column, map_groups

# Bits per hash table beyond log2 of the vector count, which keeps random collisions rare.
EXTRA_BITS = 8


def required_hash_tables(threshold: float, n_bits: int, miss_rate: float) -> int:
    """Return the table count needed to miss a pair exactly at the threshold with probability at most ``miss_rate``."""
    collision_prob = (1 - acos(threshold) / pi) ** n_bits
    return ceil(log(miss_rate) / log1p(-collision_prob))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each by a power of two so that no product overflows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=2)
def _random_hyperplanes(n_dimensions: int, n_planes: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((n_dimensions, n_planes))


def _compute_signatures(
    vectors: pa.Array, n_tables: int, n_bits: int, seed: int
) -> Columns:
    lengths = pc.list_value_length(vectors).to_numpy()
    signatures = np.zeros((len(vectors), n_tables, ceil(n_bits / 8)), np.uint8)
    for length in np.unique(lengths):
        planes = _random_hyperplanes(int(length), n_tables * n_bits, seed)
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            same_length_rows, ceil(len(same_length_rows) / buckets.BLOCK_ITEMS)
        ):
            sign_bits = _to_scaled_matrix(vectors.take(rows)) @ planes > 0
            signatures[rows] = np.packbits(
                sign_bits.reshape(len(rows), n_tables, n_bits), axis=2
            )
    return [matrix_to_binary_array(signatures.reshape(len(vectors), -1))]


def _find_similar_pairs(
    tile: pa.Table, n_tables: int, threshold: float
) -> buckets.SimilarPairs:
    a, b = np.nonzero(buckets.build_candidate_matrix(tile, n_tables))
    matrix = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    cosines = (matrix @ matrix.T)[a, b] / (norms[a] * norms[b])
    is_similar = cosines >= threshold
    return buckets.SimilarPairs(tile, a[is_similar], b[is_similar], cosines[is_similar])


def _is_valid_vector(vector: Column) -> Column:
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (size(array_compact(vector)) == size(vector))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    miss_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, and find the connected components.

    Returns each row's ``vec_id``, its ``n_links`` to other rows, the lowest ID in its component as ``component_id``,
    and a ``kept`` flag for rows with that ID. Pairs below the threshold are never linked. A pair exactly at it is
    missed with probability at most ``miss_rate`` regardless of input size, and more similar pairs far less often.

    Rows are compared only if their vectors have the same length and, unless ``within`` is None, that column is equal
    and non-null. Vectors that are null, empty or all zero, or that contain a null, NaN or infinity, are never linked.
    Every row counts regardless of its ID: duplicate rows link with each other, and null IDs sort last when choosing
    the ``component_id``.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    label = (col(within) if within else lit(0)).alias("label")
    df = embeddings.select(
        col("vec_id").cast("bigint").alias("id"),
        col("embedding").alias("vector"),
        label,
    )
    digest = struct(
        *(
            xxhash64(lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    df = df.withColumn(
        "digest", when(isnotnull("label") & _is_valid_vector(col("vector")), digest)
    )

    n_bits = ceil(log2(embeddings.count() + 1)) + EXTRA_BITS
    n_tables = required_hash_tables(threshold, n_bits, miss_rate)
    signature_struct = map_column(
        col("vector"),
        partial(_compute_signatures, n_tables=n_tables, n_bits=n_bits, seed=seed),
        "signs binary",
    )
    deduplicated = buckets.deduplicate_by_digest(
        df.filter(isnotnull("digest")), "label", "vector"
    )
    items = buckets.assign_node_ids(
        deduplicated.withColumns(
            {"signature": signature_struct["signs"], "length": size("vector")}
        )
    )

    blocking_keys = ["label", "length"]

    def verify(
        tiles: DataFrame, report: Callable[[buckets.SimilarPairs], Columns], schema: str
    ) -> DataFrame:
        projected = tiles.drop("digest", "first_id")
        group_keys = [*buckets.TILE_KEYS, *blocking_keys]
        return map_groups(
            projected,
            group_keys,
            lambda tile: report(_find_similar_pairs(tile, n_tables, threshold)),
            schema,
        )

    members = buckets.group_by_leader(
        items, n_tables, 8 * col("length"), within=blocking_keys
    )
    link_counts = buckets.count_links(
        members, n_tables, verify, core_similarity=cos(acos(threshold) / 2)
    )
    clusters = buckets.assign_clusters(df, items, link_counts)
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )
