"""Metrics on the graph in which two items are neighbours if they share a group.

The input must be distinct, materialized ``(item, group)`` rows. The full edge list is never built,
so a group of ``n`` members costs ``n`` rows rather than ``n^2`` edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from reelmill.operators.memberships import held_memberships, solve_linear_system
from reelmill.operators.overlap import Overlaps
from reelmill.operators.skew import join_skewed, materialize_counts
from reelmill.workspace import materialize, save, new_scratch_path

# Each kind of group gets a disjoint set of IDs.
_KINDS = _GIVEN, _OF_PAIR, _OF_PROFILES = range(3)


def _generate_id(kind: int) -> Column:
    return monotonically_increasing_id() * len(_KINDS) + kind


def _assign_surrogate_keys(
    members: DataFrame, key_col: str, other_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the memberships with ``key_col`` replaced by surrogate keys, and the key-to-``number`` mapping."""
    counts = members.groupBy(key_col).count().withColumn("number", _generate_id(_GIVEN))
    id_mapping, hot_keys = materialize_counts(counts, [key_col], "count")
    joined = join_skewed(
        members, id_mapping, [key_col], spread_by=[other_col], hot=hot_keys
    )
    return joined.select(col("number").alias(key_col), other_col), id_mapping.drop(
        "count"
    )


def _build_profile_corrections(
    profile_pairs: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build one correction group per profile pair, containing all items of both profiles.

    An additional group per profile cancels the weight this adds between items of the same profile.
    """
    weight = 1 - col("n_shared")
    endpoints = array("profile_a", "profile_b")
    is_cross_profile = expr("profile_a < profile_b")
    exploded_pairs = profile_pairs.select(
        explode(array_distinct(endpoints)).alias("profile"), *profile_pairs.columns
    )
    cross_groups = profile_pairs.filter(is_cross_profile).select(
        endpoints.alias("ends"), weight.alias("weight")
    )
    self_groups = exploded_pairs.groupBy("profile").agg(
        array("profile"), F.sum(when(is_cross_profile, -weight).otherwise(weight))
    )
    groups = (
        cross_groups.union(self_groups.drop("profile"))
        .filter("weight != 0")
        .withColumn("group", _generate_id(_OF_PROFILES))
    )
    groups = materialize(groups).withColumn("profile", explode("ends"))
    members = join_skewed(profiles, groups, ["profile"], spread_by=["item"])
    return members.select("item", "group", "weight")


def _build_weighted_memberships(members: DataFrame) -> DataFrame:
    """Build weighted memberships in which the weights of the groups shared by two neighbours sum to 1.

    Items that share ``n`` groups get a correction of weight ``1 - n``, applied per profile for large groups and per
    item pair for the additional overlap from small groups. The input groups must already have surrogate keys.
    """
    overlaps = Overlaps(members, min_shared=2)
    pair = array("item_a", "item_b")
    weight = expr("greatest(n_large, 1) - n_shared").alias("weight")
    pairs = overlaps.near.withColumn("group", _generate_id(_OF_PAIR))
    corrections = pairs.select(explode(pair).alias("item"), "group", weight)
    if overlaps.far is not None:
        corrections = corrections.union(
            _build_profile_corrections(overlaps.far, overlaps.profiles)
        )
    return corrections.union(members.select("item", "group", lit(1)))


def pagerank(
    members: DataFrame, damping: float = 0.85, relative_error: float = 0.009
) -> DataFrame:
    """Return ``n_neighbours`` and the PageRank ``score``, scaled to a mean of 1, for every non-isolated item.

    Each score is within ``relative_error`` of the exact value. The inverse of the system matrix is
    non-negative, so a bound on every relative residual also bounds the relative error of every score.
    """
    # The solver shuffles its keys in every iteration, and integer IDs are far smaller than names or name pairs.
    with_item_ids, item_mapping = _assign_surrogate_keys(members, "item", "group")
    with_ids, _ = _assign_surrogate_keys(materialize(with_item_ids), "group", "item")
    weighted = materialize(_build_weighted_memberships(materialize(with_ids)))
    groups, hot_groups = materialize_counts(
        weighted.groupBy("group", "weight").count(), ["group"], "count"
    )
    n_neighbours = F.sum(col("weight") * (col("count") - 1))
    with held_memberships(weighted, hot_groups) as memberships:
        # Solve for each item's contribution per neighbour: its damped score divided by its degree.
        equations = (
            memberships.by_group.join(groups)
            .groupBy("item")
            .agg(
                n_neighbours.alias("n_neighbours"),
                (n_neighbours / damping).alias("diagonal"),
                lit(1 - damping).alias("target"),
                lit((1 - damping) * relative_error).alias("tolerance"),
            )
        )
        solved = solve_linear_system(
            memberships, groups, materialize(equations.filter(col("n_neighbours") > 0))
        )
    with_natural_keys = solved.withColumnRenamed("item", "number").join(
        item_mapping, "number"
    )
    return with_natural_keys.select(
        "item", "n_neighbours", (col("diagonal") * col("solution")).alias("score")
    )


def compute_shortest_distances(members: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``distance`` in hops from the nearest source ``item`` to each reachable item.

    Runs a breadth-first search until the frontier is empty. Each level is written once.
    """
    spark = sources.sparkSession
    scratch_path = new_scratch_path(spark, "distances")
    frontier = previous_frontier = save(
        sources.select("item"), f"{scratch_path}/distance=0"
    )
    distance = 0
    with held_memberships(members) as memberships:
        while not frontier.isEmpty():
            distance += 1
            groups = (
                memberships.by_item.join(frontier, "left_semi")
                .select("group")
                .distinct()
            )
            neighbours = (
                memberships.by_group.join(groups, "left_semi").select("item").distinct()
            )
            # The graph is undirected, so a visited neighbour can only be in the current or previous frontier.
            unvisited = neighbours.join(
                frontier.union(previous_frontier), "item", "left_anti"
            )
            previous_frontier, frontier = frontier, save(
                unvisited, f"{scratch_path}/distance={distance}"
            )
    return spark.read.schema(f"{frontier.schema.toDDL()}, distance int").parquet(
        scratch_path
    )
