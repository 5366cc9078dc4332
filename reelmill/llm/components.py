"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each round hash-partitions the edges across as many tasks as the edge count requires. A task finds the components
of its partition and proposes each node's local root as its parent. Every node picks the lowest-ranked proposal
under a new random ranking, and the edges are relabeled to match. Each round eliminates a constant fraction of the
nodes. The edges of high-degree nodes are partitioned like any others, which avoids skew.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, pmod, xxhash64

from reelmill.llm.arrays import hash_columns
from reelmill.llm.executors import Columns, map_groups
from reelmill.llm.lookups import CountedTable, join_lookup, materialize_with_count
from reelmill.workspace import release_materialized

EDGES_PER_TASK = 500_000


def find_local_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, given edges ``(a, b)`` between nodes numbered from 0."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _propose_roots(share: pa.Table, seed: int) -> Columns:
    nodes, endpoints = np.unique(
        np.concatenate([share["a"].to_numpy(), share["b"].to_numpy()]),
        return_inverse=True,
    )
    ranks = hash_columns([np.array(seed), nodes, nodes], len(nodes)).view(np.int64)
    order = np.argsort(ranks)
    roots = order[
        find_local_roots(len(nodes), *np.argsort(order)[endpoints].reshape(2, -1))
    ]
    return nodes[order], nodes[roots], ranks[roots]


def _choose_parents(edges: CountedTable, n_tasks: int, seed: int) -> CountedTable:
    partitioned = edges.rows.withColumn("share", pmod(xxhash64("a", "b"), lit(n_tasks)))
    proposals = map_groups(
        partitioned,
        ["share"],
        partial(_propose_roots, seed=seed),
        "node bigint, root bigint, rank bigint",
    )
    return materialize_with_count(
        proposals.groupBy("node").agg(min_by("root", "rank").alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, names: CountedTable) -> DataFrame:
    """Replace the node IDs in ``column`` using the ``names`` mapping, leaving unmapped IDs unchanged."""
    joined = join_lookup(
        df,
        CountedTable(names.rows.toDF(column, "name"), names.n_rows),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("name", column)).select(*df.columns)


def connected_components(edges: CountedTable) -> DataFrame:
    """Label each ``node`` of the bigint edges ``(a, b)`` with a ``component``, the ID of one node in its component."""
    parents_by_round = []
    edges = CountedTable(edges.rows.select("a", "b"), edges.n_rows)
    while (n_tasks := ceil(edges.n_rows / EDGES_PER_TASK)) > 1:
        parents = _choose_parents(edges, n_tasks, seed=len(parents_by_round))
        parents_by_round.append(parents)
        remaining_edges = _relabel_nodes(
            _relabel_nodes(edges.rows, "a", parents), "b", parents
        ).filter("a != b")
        contracted = materialize_with_count(
            remaining_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        release_materialized(edges.rows)
        edges = contracted

    labels = _choose_parents(edges, 1, seed=len(parents_by_round))
    release_materialized(edges.rows)
    for parents in reversed(parents_by_round):
        previous_labels = labels
        labels = materialize_with_count(
            _relabel_nodes(parents.rows, "component", labels)
        )
        release_materialized(previous_labels.rows, parents.rows)
    return labels.rows
