"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes in a new random order, assigns every node the lowest-ranked of itself and
its neighbours as its parent, and relabels the edges. This eliminates a constant fraction of the nodes, so
even a long chain needs only a logarithmic number of iterations, each over a smaller table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from reelmill.operators.skew import HotKeys, join_skewed, materialize_counts
from reelmill.workspace import materialize, release_materialized


def _choose_parents(edges: DataFrame, seed: int) -> tuple[DataFrame, HotKeys]:
    """Return each node's ``parent``, and the high-degree nodes that need salting in joins."""
    ranked_endpoints = [
        struct(F.hash(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("offer")
    )
    node_stats = candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("parent"), count("*").alias("degree")
    )
    parents, hot_nodes = materialize_counts(node_stats, ["node"], "degree")
    return parents.drop("degree"), hot_nodes


def _contract_edges(
    edges: DataFrame, parents: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        lookup = parents.toDF(endpoint, f"parent_{endpoint}")
        edges = join_skewed(
            edges, lookup, [endpoint], spread_by=[other_endpoint], hot=hot_nodes
        )
    parent_cols = ("parent_a", "parent_b")
    non_loop_edges = edges.filter(col("parent_a") != col("parent_b"))
    return non_loop_edges.select(
        least(*parent_cols).alias("a"), greatest(*parent_cols).alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with a ``component``, identified by one of its nodes.

    Endpoints must not be null. Pass an isolated node as a self-loop.
    """
    edges = materialize(edges.select("a", "b"))
    iterations = []
    while not iterations or not edges.isEmpty():
        parents, hot_nodes = _choose_parents(edges, seed=len(iterations))
        iterations.append((parents, hot_nodes))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, parents, hot_nodes))
        release_materialized(previous_edges)

    labels = iterations.pop()[0].toDF("node", "component")
    for parents, hot_nodes in reversed(iterations):
        lookup = labels.toDF("parent", "component")
        joined = join_skewed(
            parents, lookup, ["parent"], "left", spread_by=["node"], hot=hot_nodes
        )
        labels = joined.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels
