"""Compute link counts and clusters from locality-sensitive hash (LSH) signatures without materializing the pairs.

1. Rows with identical content are deduplicated into one *item*, so exact duplicates cost no more than one row.
2. A signature is split into equal-width *bands*. Items that match in a band share a bucket and are candidate pairs.
3. A bucket's *leader* is its item with the lowest node ID, and all buckets with the same leader form one group. Near
   duplicates share most of their buckets, so an item is shuffled to a few leaders instead of once per band.
4. Items in a large group are first compared only with its leader. Those within half the distance threshold form its
   *core*. By the triangle inequality they all link with each other, so they are counted without pairwise comparison.
5. Each group is split into blocks of bounded size, and each pair of blocks forms a *tile* unless both are core blocks.
   The remaining pairs of any group can thus be compared exhaustively, across as many tasks as needed.
6. A tile evaluates a pair only if its first matching band maps to the tile's leader, so each is evaluated exactly once.
   It returns one row per linked item: its link count and the root of its connected component within the tile.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from reelmill.llm.arrays import flatten_bytes, hash_columns
from reelmill.llm.components import connected_components, find_local_roots
from reelmill.llm.executors import Columns
from reelmill.llm.lookups import CountedTable, join_lookup, materialize_with_count
from reelmill.operators.dedup import dedup_keep_first
from reelmill.workspace import materialize

# Target block size: about BLOCK_ITEMS items, or fewer if their content reaches BLOCK_BYTES.
BLOCK_ITEMS = 1024
BLOCK_BYTES = 2**21
# Number of items compared with the other block of a tile in one vectorized step.
STRIP_SIZE = 64
# Safety margin added to the core threshold, so that floating-point rounding never decides a link within a core.
CORE_MARGIN = 1e-9

TILE_KEYS = ("leader", "low_block", "high_block")
_LINK_COUNTS_SCHEMA = "node bigint, n_links bigint, root bigint"
_LEADER_BLOCK = -1


class SimilarPairs(NamedTuple):
    """Row index pairs ``(a, b)`` in a tile that meet the threshold, with their exact similarities."""

    tile: pa.Table
    a: np.ndarray
    b: np.ndarray
    similarity: np.ndarray


# Takes tiles, a callback and an output schema. Finds each tile's similar pairs and returns the callback's results.
Verifier = Callable[[DataFrame, Callable[[SimilarPairs], Columns], str], DataFrame]


def deduplicate_by_digest(df: DataFrame, *content_cols: str) -> DataFrame:
    """Return one row per ``digest``: its row count as ``copies``, lowest ``id`` as ``first_id``, and content."""
    content_aggs = [first(name).alias(name) for name in content_cols]
    return df.groupBy("digest").agg(
        count("*").alias("copies"), F.min("id").alias("first_id"), *content_aggs
    )


def assign_node_ids(items: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID to each item, and materialize the result so that the IDs are stable across retries."""
    return materialize(items.withColumn("node", monotonically_increasing_id()))


def group_by_leader(
    items: DataFrame, n_bands: int, n_bytes: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per item and bucket ``leader``, with the ``bands`` that map to that leader and a null ``core``.

    Items must have a ``node`` and a binary ``signature``; ``n_bytes`` is their content size. Items share a bucket
    only if they match on the ``within`` columns.
    """
    band = col("band")
    width = (length("signature") / n_bands).cast("int")
    bucket = xxhash64(*within, band, substring("signature", band * width + 1, width))
    banded = items.withColumn("band", explode(sequence(lit(0), lit(n_bands - 1))))
    entries = banded.select("node", "band", bucket.alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    with_leader = join_lookup(
        entries,
        materialize_with_count(buckets.filter("size > 1").drop("size")),
        ["bucket"],
    )
    memberships = (
        with_leader.repartition("node")
        .groupBy("node", "leader")
        .agg(collect_list("band").alias("bands"))
    )
    block_share = F.least(
        greatest(n_bytes / BLOCK_BYTES, lit(1 / BLOCK_ITEMS)), lit(1.0)
    )
    members = materialize(memberships.join(items, "node"))
    return members.withColumns(
        {"block_share": block_share, "core": lit(None).cast("bigint")}
    )


def _hash_block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), n_blocks_col)


def _explode_block_ids(n_blocks: Column) -> Column:
    return explode(when(n_blocks > 0, sequence(lit(0), n_blocks - 1)))


def deal_into_tiles(members: DataFrame) -> DataFrame:
    """Replicate each group member to every tile it belongs to, adding the ``TILE_KEYS`` columns and its ``block``.

    The group's largest core goes into the inner blocks and all other members into the outer blocks. Inner blocks
    are paired only with outer blocks.
    """
    core_sizes = members.groupBy("leader", "core").agg(
        F.sum("block_share").alias("share")
    )
    core_share = when(isnotnull("core"), col("share")).otherwise(0)
    layouts = core_sizes.groupBy("leader").agg(
        F.sum("share").alias("share"),
        max_by("core", core_share).alias("inner_core"),
        ceil(F.max(core_share)).alias("n_inner"),
        ceil(F.sum("share") - F.max(core_share)).alias("n_outer"),
    )
    large_groups = materialize_with_count(layouts.filter("share > 1").drop("share"))
    with_layout = join_lookup(members, large_groups, ["leader"], "left").fillna(
        {"n_inner": 0, "n_outer": 1}
    )

    is_inner = col("core") == col("inner_core")
    n_outer = col("n_outer")
    block = when(is_inner, n_outer + _hash_block_id("n_inner")).otherwise(
        _hash_block_id("n_outer")
    )
    n_paired_blocks = when(is_inner, n_outer).otherwise(n_outer + col("n_inner"))
    replicated = with_layout.withColumn("block", block).withColumn(
        "other", _explode_block_ids(n_paired_blocks)
    )
    tile_cols = {
        "low_block": F.least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return replicated.withColumns(tile_cols).select(
        *members.columns, "block", *tile_cols
    )


def _build_leader_tiles(
    members: DataFrame, large_groups: CountedTable, n_bands: int
) -> DataFrame:
    """Pair each large group's leader with each of its blocks. An item is assigned only to its highest-weight group."""
    large_group_members = join_lookup(members, large_groups, ["leader"])
    followers = dedup_keep_first(
        large_group_members, ["node"], [desc("weight"), "leader"]
    )
    followers = followers.withColumns(
        dict.fromkeys(("block", "high_block"), _hash_block_id("n_blocks"))
    )
    leaders = large_group_members.filter("node = leader").withColumn(
        "high_block", _explode_block_ids(col("n_blocks"))
    )
    leaders = leaders.withColumns(
        {"block": lit(_LEADER_BLOCK), "bands": sequence(lit(0), lit(n_bands - 1))}
    )
    tiles = followers.unionByName(leaders).withColumn(
        "low_block", lit(_LEADER_BLOCK).cast("bigint")
    )
    return tiles.drop("n_blocks", "weight")


def get_signature_matrix(tile: pa.Table) -> np.ndarray:
    """Return the signatures as a byte matrix with one row per item."""
    return flatten_bytes(tile["signature"])[0].reshape(len(tile), -1)


def build_candidate_matrix(
    tile: pa.Table,
    n_bands: int,
    keep: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Return a boolean matrix of the row pairs to verify, each in one direction, optionally filtered by ``keep``."""
    n_rows = len(tile)
    band_hashes = hash_columns(
        get_signature_matrix(tile).reshape(n_rows * n_bands, -1).T, n_rows * n_bands
    ).reshape(n_rows, n_bands)
    is_group_band = np.zeros((n_rows, n_bands), bool)
    is_group_band[
        pc.list_parent_indices(tile["bands"]).to_numpy(),
        pc.list_flatten(tile["bands"]).to_numpy(),
    ] = True
    blocks = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left_rows = np.flatnonzero(blocks == low)
    right_rows = np.flatnonzero(blocks == high)
    cores = pc.coalesce(tile["core"], pa.array(-1 - np.arange(n_rows))).to_numpy()

    candidates = np.zeros((n_rows, n_rows), bool)
    for start in range(0, len(left_rows), STRIP_SIZE):
        strip = left_rows[start : start + STRIP_SIZE]
        other_rows = right_rows[start if low == high else 0 :]
        band_matches = band_hashes[strip, None] == band_hashes[other_rows]
        is_candidate = (
            band_matches.any(axis=2)
            & is_group_band[strip[:, None], band_matches.argmax(axis=2)]
        )
        is_candidate &= cores[strip, None] != cores[other_rows]
        strip_idx, other_idx = np.nonzero(
            np.triu(is_candidate, 1) if low == high else is_candidate
        )
        a, b = strip[strip_idx], other_rows[other_idx]
        candidates[a, b] = keep(a, b) if keep else True
    return candidates


def _count_tile_links(links: SimilarPairs) -> Columns:
    tile, a, b, _ = links
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = (
        np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    ).astype(np.int64)
    is_linked = n_links > 0
    return (
        nodes[is_linked],
        n_links[is_linked],
        nodes[find_local_roots(len(tile), a, b)[is_linked]],
    )


def _find_core_members(links: SimilarPairs, least: float) -> Columns:
    core_rows = links.b[links.similarity >= least]
    return [
        links.tile[name].to_numpy()[core_rows] for name in ("node", "leader", "copies")
    ]


def count_links(
    members: DataFrame, n_bands: int, verify: Verifier, core_similarity: float
) -> DataFrame:
    """Return partial link counts: rows of a ``node``, its ``n_links``, and a ``root`` that those links connect it to.

    Items that meet ``core_similarity`` with the same leader are counted as linked with each other. The counts are
    exact if it corresponds to half the distance threshold. The components are exact for any value at or above the
    similarity threshold.
    """
    size_aggs = ceil(F.sum("block_share")).alias("n_blocks"), F.sum(
        size("bands")
    ).alias("weight")
    large_groups = materialize_with_count(
        members.groupBy("leader").agg(*size_aggs).filter("n_blocks > 1")
    )
    if not large_groups.n_rows:
        single_block_cols = dict.fromkeys(
            ("block", "low_block", "high_block"), lit(0).cast("bigint")
        )
        return verify(
            members.withColumns(single_block_cols),
            _count_tile_links,
            _LINK_COUNTS_SCHEMA,
        )

    find_cores = partial(_find_core_members, least=core_similarity + CORE_MARGIN)
    schema = "node bigint, core bigint, copies bigint"
    cores = materialize(
        verify(_build_leader_tiles(members, large_groups, n_bands), find_cores, schema)
    )
    core_totals = materialize_with_count(
        cores.groupBy("core").agg(F.sum("copies").alias("total"))
    )
    core_link_counts = join_lookup(cores, core_totals, ["core"]).selectExpr(
        "node", "total - copies AS n_links", "core AS root"
    )
    with_core = members.drop("core").join(cores.select("node", "core"), "node", "left")
    return verify(
        deal_into_tiles(with_core), _count_tile_links, _LINK_COUNTS_SCHEMA
    ).unionByName(core_link_counts)


def assign_clusters(
    df: DataFrame, items: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Return each row's ``id``, ``digest``, ``n_links`` and ``class_id``, the lowest ID in its cluster.

    ``leads`` flags the row with that ID. If IDs repeat within a cluster, only rows with one digest are flagged.
    """
    partial_counts = materialize_with_count(link_counts)
    labels = connected_components(
        CountedTable(
            partial_counts.rows.selectExpr("node AS a", "root AS b"),
            partial_counts.n_rows,
        )
    )
    node_counts = (
        partial_counts.rows.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(labels, "node")
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    component = coalesce("component", "node").alias("component")
    labeled_items = items.join(node_counts, "node", "left").select(
        "digest", "first_id", component, n_links.alias("n_links")
    )
    linked = materialize_with_count(labeled_items.filter("n_links > 0"))

    representative = F.min(
        struct(isnull("first_id").alias("is_null"), "first_id", "digest")
    ).alias("first")
    clustered = join_lookup(
        linked.rows,
        materialize_with_count(linked.rows.groupBy("component").agg(representative)),
        ["component"],
    )
    is_representative = col("id").eqNullSafe(col("first.first_id")) & (
        col("digest") == col("first.digest")
    )
    return join_lookup(
        df.select("id", "digest"),
        CountedTable(clustered, linked.n_rows),
        ["digest"],
        "left",
    ).select(
        "id",
        "digest",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("first.first_id", "id").alias("class_id"),
        (isnull("first") | is_representative).alias("leads"),
    )
