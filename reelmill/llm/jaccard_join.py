"""A self-join of documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

Candidate pairs share a band of their MinHash signatures. Their MinHash values are compared incrementally, and a pair
is pruned as soon as its posterior probability of meeting the threshold falls below a tolerance (BayesLSH-Lite;
Satuluri and Parthasarathy, VLDB 2012). Only the texts of the remaining pairs are fetched and compared exactly.

Jaccard distance is a metric, so the triangle inequality avoids pairwise comparison in large groups of near duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, unhex, xxhash64

from reelmill.llm import buckets
from reelmill.llm.arrays import matrix_to_binary_array, flatten_bytes
from reelmill.llm.corpus import select_id_and_text, sanitize_text
from reelmill.llm.executors import Columns, map_batches, map_groups
from reelmill.llm.lookups import CountedTable, join_lookup, materialize_with_count
from reelmill.llm.shingles import MINHASH_TYPE, exact_jaccard, compute_minhashes
from reelmill.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard threshold for linking two texts, and the MinHash LSH and pruning parameters that control recall.

    Pairs below ``threshold`` are never linked. With the defaults, the false negative rate is about 4e-6 for a pair
    exactly at the threshold, and below 1e-8 for a pair at 0.85. A lower threshold needs more or narrower bands:
    a pair with similarity J shares no band with probability ``(1 - J ** band_values) ** n_bands``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_values: int = 5
    values_per_look: int = 32
    tolerance: float = 1e-7
    seed: int = 0

    @property
    def n_values(self) -> int:
        return self.n_bands * self.band_values

    def posteriors(self, n_compared: int) -> list[float]:
        """Return the probability of meeting the threshold given 0, 1, 2, ... matches among ``n_compared`` values.

        Under a uniform prior the similarity has a beta posterior, whose upper tail is a binomial sum.
        """
        n, t = n_compared + 1, self.threshold
        return list(
            accumulate(comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(n))
        )

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """For each pruning step, the slice of MinHash values to compare and the cumulative matches needed to pass."""
        steps = []
        for start in range(0, self.n_values, self.values_per_look):
            stop = min(start + self.values_per_look, self.n_values)
            steps.append(
                (
                    slice(start, stop),
                    sum(
                        posterior < self.tolerance
                        for posterior in self.posteriors(stop)
                    ),
                )
            )
        return steps

    def may_be_reached(
        self, minhashes: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the row pairs ``(a, b)`` that pass pruning. Pruned pairs are skipped in later steps."""
        active = np.arange(len(a))
        n_matches = np.zeros(len(a), np.int64)
        for hash_slice, min_matches in self.looks:
            n_matches += np.count_nonzero(
                minhashes[a[active], hash_slice] == minhashes[b[active], hash_slice],
                axis=1,
            )
            active = active[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return np.bincount(active, minlength=len(a)) > 0


def _hash_text(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _with_digest(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).select(
        col("doc_id").alias("id"), _hash_text(col("text")).alias("digest"), "text"
    )


def _compute_signatures(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    minhashes, has_words = compute_minhashes(
        batch["text"], similarity.shingle_words, similarity.n_values, similarity.seed
    )
    return (
        batch["id"],
        batch["digest"],
        has_words,
        np.diff(flatten_bytes(batch["text"])[1]),
        matrix_to_binary_array(minhashes),
    )


def _prune_candidates(tile: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Prune a tile's candidate pairs and return the items still in a pair, each with a bitmap of partner indices."""
    minhashes = buckets.get_signature_matrix(tile).view(MINHASH_TYPE)
    candidates = buckets.build_candidate_matrix(
        tile, similarity.n_bands, partial(similarity.may_be_reached, minhashes)
    )
    paired_rows = np.flatnonzero(candidates.any(axis=0) | candidates.any(axis=1))
    partners = matrix_to_binary_array(
        np.packbits(candidates[np.ix_(paired_rows, paired_rows)], axis=1)
    )
    pruned_tile = tile.select(
        [*buckets.TILE_KEYS, "node", "first_id", "copies", "digest"]
    ).take(paired_rows)
    return (
        *(column.combine_chunks() for column in pruned_tile.columns),
        np.arange(len(paired_rows)),
        partners,
    )


def _find_similar_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> buckets.SimilarPairs:
    """Return the pairs in a pruned tile whose exact Jaccard similarity meets the threshold, with their similarities."""
    partners = np.unpackbits(
        flatten_bytes(tile["partners"])[0].reshape(len(tile), -1), axis=1
    )
    a, partner_indices = np.nonzero(partners)
    b = np.argsort(tile["place"].to_numpy())[partner_indices]
    jaccard = exact_jaccard(
        tile["text"].combine_chunks(), a, b, similarity.shingle_words
    )
    is_similar = jaccard >= similarity.threshold
    return buckets.SimilarPairs(tile, a[is_similar], b[is_similar], jaccard[is_similar])


def _verify_candidates(
    docs: DataFrame,
    similarity: SimilarityConfig,
    tiles: DataFrame,
    report: Callable[[buckets.SimilarPairs], Columns],
    schema: str,
) -> DataFrame:
    """Prune candidates by signature, join in the remaining texts, and apply ``report`` to each tile's similar pairs."""
    bigint_fields = ", ".join(
        f"{name} bigint" for name in (*buckets.TILE_KEYS, "node", "first_id", "copies")
    )
    pruned_schema = f"{bigint_fields}, digest binary, place int, partners binary"
    pruned = materialize_with_count(
        map_groups(
            tiles,
            buckets.TILE_KEYS,
            partial(_prune_candidates, similarity=similarity),
            pruned_schema,
        )
    )

    candidate_keys = CountedTable(
        pruned.rows.select(xxhash64("first_id", "digest").alias("key")), pruned.n_rows
    )
    texts = join_lookup(
        _with_digest(docs).withColumn("key", xxhash64("id", "digest")),
        candidate_keys,
        ["key"],
        "left_semi",
    )
    with_text = pruned.rows.join(
        texts.select("digest", "text").dropDuplicates(["digest"]), "digest"
    )
    return map_groups(
        with_text,
        buckets.TILE_KEYS,
        lambda tile: report(_find_similar_pairs(tile, similarity)),
        schema,
    )


def _build_lsh_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-document signatures, the deduplicated items, and those items grouped by LSH bucket leader."""
    schema = (
        "id bigint, digest binary, has_words boolean, n_bytes bigint, signature binary"
    )
    signatures = materialize(
        map_batches(
            _with_digest(docs),
            partial(_compute_signatures, similarity=similarity),
            schema,
        )
    )
    items = buckets.assign_node_ids(
        buckets.deduplicate_by_digest(
            signatures.filter("has_words"), "n_bytes", "signature"
        )
    )
    return (
        signatures,
        items,
        buckets.group_by_leader(items, similarity.n_bands, col("n_bytes")),
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, core_similarity: float
) -> DataFrame:
    signatures, items, members = _build_lsh_groups(docs, similarity)
    link_counts = buckets.count_links(
        members,
        similarity.n_bands,
        partial(_verify_candidates, docs, similarity),
        core_similarity,
    )
    return buckets.assign_clusters(signatures, items, link_counts)


def find_jaccard_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its ``n_links`` to other rows, and the lowest ID in its cluster as ``class_id``.

    Words are lowercased before comparison. A text shorter than one shingle links only with texts of the same words,
    and a null or blank text is never linked. Every row counts regardless of its ID: duplicate rows link with each
    other, and null IDs sort last when choosing the ``class_id``.
    """
    clusters = _cluster_documents(
        docs, similarity, core_similarity=(1 + similarity.threshold) / 2
    )
    return clusters.selectExpr("id AS doc_id", "class_id", "n_links")


def find_jaccard_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the similar pairs of distinct texts: ``doc_id_a``, ``doc_id_b`` and their ``jaccard`` similarity.

    Exact duplicates are represented by their lowest ID. A group of n near duplicates has up to n * (n - 1) / 2
    pairs, so prefer ``find_jaccard_clusters`` for a corpus that may contain large groups.
    """

    def to_id_pairs(links: buckets.SimilarPairs) -> Columns:
        ids = links.tile["first_id"].combine_chunks()
        return ids.take(links.a), ids.take(links.b), links.similarity

    *_, members = _build_lsh_groups(docs, similarity)
    tiles = buckets.deal_into_tiles(members)
    pairs = _verify_candidates(
        docs, similarity, tiles, to_id_pairs, "a bigint, b bigint, jaccard double"
    )
    return pairs.selectExpr(
        "if(a < b, a, b) AS doc_id_a", "if(a < b, b, a) AS doc_id_b", "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the lowest ID from each ``find_jaccard_clusters`` cluster, preserving all columns.

    Link counts are not needed here, so texts that link with the same leader are never compared with each other.
    """
    clusters = _cluster_documents(
        docs, similarity, core_similarity=similarity.threshold
    )
    representative_keys = clusters.filter("leads").select(
        struct("id", "digest").alias("key")
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("id"),
        _hash_text(sanitize_text()).alias("digest"),
    )
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.join(representative_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
