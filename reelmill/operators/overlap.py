"""An exact set-overlap join that finds pairs of items with several groups in common.

A self-join within a group is quadratic in the group's size, so it is only applied directly to small groups. Large
groups use two optimizations that keep the result exact.

* Items that belong to the same large groups share a *profile*, and only profiles are compared.
* Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Rank groups by descending size. If two profiles share
  ``k`` groups, the smallest of those ranks after at least ``k - 1`` others in both profiles. Each profile can
  therefore skip its ``k - 1`` largest groups during candidate generation. The skipped groups are then checked for
  the candidate pairs only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from reelmill.operators.dedup import top_n_per_key
from reelmill.operators.skew import (
    HotKeys,
    SaltedRows,
    join_skewed,
    materialize_counts,
    estimate_num_partitions,
)
from reelmill.workspace import materialize, materialize_with_metrics

# Up to this size, self-joining a group is cheaper than looking it up for each candidate pair.
LARGE_GROUP = 512

_ITEM_PAIR_KEYS = ["item_a", "item_b"]
_PROFILE_PAIR_KEYS = ["profile_a", "profile_b"]


def _n_meetings(size: Column) -> Column:
    """Aggregate group sizes into the total number of co-occurrences (within-group pairs)."""
    return coalesce(F.sum(shiftright(size * (size - 1), 1)), lit(0))


def _join_cooccurrences(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_meetings: int
) -> DataFrame:
    """Join on ``keys`` and keep pairs with ``item_a < item_b``. Non-key columns are suffixed ``_a`` and ``_b``."""
    # The join output is much larger than its input, so Spark must not coalesce partitions based on input size.
    n_partitions = max(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        estimate_num_partitions(left, n_meetings),
    )

    def prepare_side(df: DataFrame, suffix: str) -> DataFrame:
        names = (name if name in keys else f"{name}_{suffix}" for name in df.columns)
        return df.repartition(n_partitions, *keys).toDF(*names)

    return (
        prepare_side(left, "a")
        .join(prepare_side(right, "b").hint("merge"), list(keys))
        .filter(col("item_a") < col("item_b"))
    )


def _join_cooccurrences_tiled(
    members: DataFrame, hot_groups: HotKeys, n_meetings: int
) -> DataFrame:
    """Self-join the prefix-filtered large groups, splitting each into tiles of bounded size."""
    widths = members.groupBy("group").agg(
        ceil(count("*") / LARGE_GROUP).cast("int").alias("width")
    )
    tiled = join_skewed(members, widths, ["group"], spread_by=["item"], hot=hot_groups)
    item_bucket = pmod(F.hash("item"), col("width"))
    all_buckets = explode(sequence(lit(0), col("width") - 1))
    left = tiled.select(
        *members.columns, item_bucket.alias("row"), all_buckets.alias("column")
    )
    right = tiled.select(
        *members.columns, all_buckets.alias("row"), item_bucket.alias("column")
    )
    return _join_cooccurrences(
        left, right, ["group", "row", "column"], n_meetings
    ).drop("row", "column")


def _pair_count_aggs(mark: str) -> list[Column]:
    return [
        count("*").alias("n_shared"),
        F.min(mark).alias("least"),
        F.max(mark).alias("greatest"),
    ]


def _count_cooccurrences(
    cooccurrences: DataFrame,
    n_meetings: int,
    hot_items: HotKeys,
    **pair_columns: Column,
) -> DataFrame:
    """Count co-occurrences per pair in partitions of bounded size. ``pair_columns`` must depend only on the pair.

    Rows are partitioned by ``item_a``, because runs of the same item compress far better than scattered pairs.
    """
    projected = cooccurrences.select(
        *_ITEM_PAIR_KEYS,
        "mark_a",
        *(column.alias(name) for name, column in pair_columns.items()),
    )
    partitioned, keys = SaltedRows(
        projected, ["item_a"], ["item_b"], hot_items
    ).gathered(n_meetings)
    pair_counts = partitioned.groupBy(*keys, "item_b", *pair_columns).agg(
        *_pair_count_aggs("mark_a")
    )
    return pair_counts.select(
        *_ITEM_PAIR_KEYS, "n_shared", "least", "greatest", *pair_columns
    )


def _merge_count_aggs() -> list[Column]:
    return [
        F.sum("n_shared").alias("n_shared"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]


def _build_bitmask_signatures(
    profile_groups: DataFrame, skipped_groups: DataFrame, n_skipped: int
) -> DataFrame:
    """Build each item's signature: its large-group count and 64-bit mask, plus the bit of each skipped group."""
    bit = expr("shiftleft(1L, pmod(hash(`group`), 64))")
    skipped_bits = [
        F.max(when(col("place") == n, bit)).alias(f"out{n}")
        for n in range(1, n_skipped + 1)
    ]
    ranked = profile_groups.join(
        skipped_groups.select("item", "group", "place"), ["item", "group"], "left"
    )
    return ranked.groupBy("item").agg(
        count("*").alias("n_held"), bit_or(bit).alias("bits"), *skipped_bits
    )


def _missed_groups_upper_bound(n_skipped: int) -> Column:
    """Return a signature-based upper bound on the number of shared groups that the prefix filter missed for a pair.

    Both items skip a prefix of the same ranking, so one of them skips all of the missed groups.
    """

    def count_skipped_matches(side: str, other_side: str) -> Column:
        matches = (
            col(f"out{n}_{side}").bitwiseAND(col(f"bits_{other_side}"))
            for n in range(1, n_skipped + 1)
        )
        return sum((when(match != 0, 1).otherwise(0) for match in matches), lit(0))

    return greatest(count_skipped_matches("a", "b"), count_skipped_matches("b", "a"))


def _shared_large_groups_upper_bound() -> Column:
    """Return an upper bound on a pair's shared large groups. Each bit set on only one side rules out a group."""
    bounds = (
        f"n_held_{side} - bit_count(bits_{side} & ~bits_{other_side})"
        for side, other_side in ("ab", "ba")
    )
    return least(*map(expr, bounds))


def _count_pairs_in_small_groups(
    small_members: DataFrame, min_shared: int, n_meetings: int, hot_items: HotKeys
) -> DataFrame:
    """Count co-occurrences of pairs that may qualify, adding their ordered profiles if they may share a large group."""
    max_shared_large = _shared_large_groups_upper_bound()
    min_profile, max_profile = (
        when(max_shared_large > 0, func(*_PROFILE_PAIR_KEYS))
        for func in (least, greatest)
    )
    pair_columns = {
        "profile_a": min_profile,
        "profile_b": max_profile,
        "n_held": max_shared_large,
        "doubt": _missed_groups_upper_bound(min_shared - 1),
    }
    pair_counts = _count_cooccurrences(
        _join_cooccurrences(small_members, small_members, ["group"], n_meetings),
        n_meetings,
        hot_items,
        **pair_columns,
    )
    return materialize(pair_counts.filter(f"n_shared + n_held >= {min_shared}"))


def _count_pairs_in_large_groups(
    members: DataFrame, min_shared: int, hot_groups: HotKeys
) -> DataFrame:
    """Count co-occurrences of profiles. Partition by pair, since any profile may co-occur with very many others."""
    n_meetings = (
        members.groupBy("group").count().agg(_n_meetings(col("count"))).first()[0]
    )
    cooccurrences = _join_cooccurrences_tiled(members, hot_groups, n_meetings)
    projected = cooccurrences.select(
        *_ITEM_PAIR_KEYS,
        "mark_a",
        _missed_groups_upper_bound(min_shared - 1).alias("doubt"),
    )
    by_pair = projected.repartition(
        estimate_num_partitions(projected, n_meetings), *_ITEM_PAIR_KEYS
    ).groupBy(*_ITEM_PAIR_KEYS)
    return by_pair.agg(*_pair_count_aggs("mark_a"), F.max("doubt").alias("doubt"))


def _find_candidate_profile_pairs(
    large_group_pairs: DataFrame, small_group_pairs: DataFrame, min_shared: int
) -> DataFrame:
    """Return counts for profile pairs that may qualify, allowing for small groups shared by their items (``help``)."""
    small_group_candidates = small_group_pairs.filter(
        "profile_a < profile_b"
    ).selectExpr(
        "profile_a AS item_a",
        "profile_b AS item_b",
        "0L AS n_shared",
        "doubt",
        "n_shared AS help",
    )
    combined = large_group_pairs.withColumn("help", lit(0)).unionByName(
        small_group_candidates, allowMissingColumns=True
    )
    bounds = combined.groupBy(*_ITEM_PAIR_KEYS).agg(
        *_merge_count_aggs(), F.max("doubt").alias("doubt"), F.max("help").alias("help")
    )
    return materialize(bounds.filter(f"n_shared + doubt + help >= {min_shared}"))


def _count_missed_cooccurrences(
    candidates: DataFrame,
    profile_groups: DataFrame,
    skipped_groups: DataFrame,
    retained_groups: DataFrame,
) -> DataFrame:
    """Count the shared groups that candidate pairs skipped. A group skipped by both is counted once, via ``item_a``."""

    def find_missed_groups(
        item_col: str, other_col: str, other_groups: DataFrame
    ) -> DataFrame:
        unverified_pairs = candidates.filter(col("doubt") > 0).select(
            item_col, other_col
        )
        skipped = skipped_groups.select(col("item").alias(item_col), "group", "mark")
        probes = join_skewed(
            unverified_pairs, skipped, [item_col], spread_by=[other_col]
        )
        memberships = other_groups.select(col("item").alias(other_col), "group")
        return probes.join(memberships, [other_col, "group"], "left_semi")

    missed = find_missed_groups("item_a", "item_b", profile_groups).unionByName(
        find_missed_groups("item_b", "item_a", retained_groups)
    )
    return missed.groupBy(*_ITEM_PAIR_KEYS).agg(*_pair_count_aggs("mark"))


def _assign_profiles(large_members: DataFrame) -> DataFrame:
    """Map each ``item`` to its ``profile``, the minimum item with exactly the same set of large groups."""
    digest = struct(
        *(bit_xor(xxhash64(lit(half), "group")).alias(half) for half in ("high", "low"))
    )
    digests = materialize(large_members.groupBy("item").agg(digest.alias("digest")))
    digest_profiles = digests.groupBy("digest").agg(F.min("item").alias("profile"))
    return materialize(
        join_skewed(digests, digest_profiles, ["digest"], spread_by=["item"]).select(
            "item", "profile"
        )
    )


def _symmetrize_pairs(
    pairs: DataFrame, pair_cols: Sequence[str], names: Sequence[str], *extra_cols: str
) -> DataFrame:
    directions = [
        struct(*(col(column).alias(name) for column, name in zip(order, names)))
        for order in (pair_cols, pair_cols[::-1])
    ]
    return pairs.select(
        inline(array_distinct(array(*directions))), "n_shared", *extra_cols
    )


class Overlaps:
    """Item pairs that share at least ``min_shared`` groups, stored by profile to avoid enumerating every pair.

    ``members`` must hold distinct (``item``, ``group``) rows and should be materialized. If ``mark`` names a group
    attribute, pair counts include its ``least`` and ``greatest`` value alongside ``n_shared``.

    * ``near`` holds counts for qualifying pairs that share a small group. ``n_large`` counts their shared large groups.
    * ``far`` holds counts for pairs ``profile_a <= profile_b`` that qualify on large groups alone, and ``profiles``
      maps each ``item`` in a large group to its ``profile``. Both are None if there are no large groups.
    """

    def __init__(self, members: DataFrame, min_shared: int, mark: str | None = None):
        self._min_shared = min_shared
        counts = (
            members.groupBy("item")
            .agg(count("*").alias("n_groups"))
            .filter(col("n_groups") >= min_shared)
        )
        self._counts, self._hot_items = materialize_counts(counts, ["item"], "n_groups")
        members = members.select(
            "item", "group", (col(mark) if mark else lit(False)).alias("mark")
        )
        members = join_skewed(
            members,
            self._counts,
            ["item"],
            "left_semi",
            spread_by=["group"],
            hot=self._hot_items,
        )
        size = col("size")
        group_sizes, metrics = materialize_with_metrics(
            members.groupBy("group").agg(count("*").alias("size")).filter(size > 1),
            n_meetings=_n_meetings(when(size <= LARGE_GROUP, size)),
        )
        self._n_meetings = metrics["n_meetings"]
        large_groups, hot_groups = materialize_counts(
            group_sizes.filter(size > LARGE_GROUP), ["group"], "size"
        )
        if large_groups.isEmpty():
            self.profiles = self.far = None
            cooccurrences = _join_cooccurrences(
                members, members, ["group"], self._n_meetings
            )
            small_group_pairs = _count_cooccurrences(
                cooccurrences, self._n_meetings, self._hot_items
            ).withColumn("n_large", lit(0))
        else:
            self.profiles, self.far, small_group_pairs = self._around_large_groups(
                materialize(members), large_groups, hot_groups
            )
        self.near = small_group_pairs.filter(col("n_shared") >= min_shared)

    def _around_large_groups(
        self, members: DataFrame, large_groups: DataFrame, hot_groups: HotKeys
    ) -> tuple[DataFrame, ...]:
        small_members = join_skewed(
            members,
            large_groups,
            ["group"],
            "left_anti",
            spread_by=["item"],
            hot=hot_groups,
        )
        large_members = materialize(
            join_skewed(
                members, large_groups, ["group"], spread_by=["item"], hot=hot_groups
            )
        )
        profiles = _assign_profiles(large_members)
        n_skipped = self._min_shared - 1

        def join_on_item(
            df: DataFrame, lookup: DataFrame, how: str = "left"
        ) -> DataFrame:
            return materialize(
                join_skewed(
                    df, lookup, ["item"], how, spread_by=["group"], hot=self._hot_items
                )
            )

        profile_groups = join_on_item(
            large_members, profiles.filter("item = profile"), "left_semi"
        )
        skipped_groups = materialize(
            top_n_per_key(profile_groups, ["item"], [desc("size"), "group"], n_skipped)
        )
        signatures = materialize(
            _build_bitmask_signatures(profile_groups, skipped_groups, n_skipped)
        )
        retained_groups = join_on_item(
            profile_groups.drop("size").join(
                skipped_groups, ["item", "group"], "left_anti"
            ),
            signatures,
        )
        item_signatures = join_skewed(
            profiles,
            signatures.withColumnRenamed("item", "profile"),
            ["profile"],
            spread_by=["item"],
        )

        small_with_signatures = join_on_item(small_members, item_signatures).fillna(
            {"n_held": 0, "bits": 0}
        )
        small_group_pairs = _count_pairs_in_small_groups(
            small_with_signatures, self._min_shared, self._n_meetings, self._hot_items
        )
        large_group_pairs = _count_pairs_in_large_groups(
            retained_groups, self._min_shared, hot_groups
        )
        candidates = _find_candidate_profile_pairs(
            large_group_pairs, small_group_pairs, self._min_shared
        )
        partial_counts = candidates.drop("doubt", "help").union(
            _count_missed_cooccurrences(
                candidates, profile_groups, skipped_groups, retained_groups
            )
        )
        self_pairs = profile_groups.groupBy(
            *(col("item").alias(key) for key in _ITEM_PAIR_KEYS)
        ).agg(*_pair_count_aggs("mark"))
        exact_counts = (
            partial_counts.groupBy(*_ITEM_PAIR_KEYS)
            .agg(*_merge_count_aggs())
            .union(self_pairs)
        )
        exact_counts = materialize(
            exact_counts.withColumnsRenamed(
                dict(zip(_ITEM_PAIR_KEYS, _PROFILE_PAIR_KEYS))
            )
        )

        lookup = exact_counts.toDF(
            *_PROFILE_PAIR_KEYS, "n_large", "least_large", "greatest_large"
        )
        enriched = join_skewed(
            small_group_pairs.filter("n_held > 0"),
            lookup,
            _PROFILE_PAIR_KEYS,
            "left",
            spread_by=_ITEM_PAIR_KEYS,
        )
        small_group_pairs = (
            enriched.unionByName(
                small_group_pairs.filter("n_held = 0"), allowMissingColumns=True
            )
            .fillna({"n_large": 0})
            .select(
                *_ITEM_PAIR_KEYS,
                (col("n_shared") + col("n_large")).alias("n_shared"),
                least("least", "least_large").alias("least"),
                greatest("greatest", "greatest_large").alias("greatest"),
                "n_large",
            )
        )
        return (
            profiles,
            exact_counts.filter(col("n_shared") >= self._min_shared),
            small_group_pairs,
        )

    def _for_each_item(self, df: DataFrame, name: str) -> DataFrame:
        """Expand each row to one row per item in its ``profile_a``."""
        return join_skewed(
            self.profiles.toDF(name, "profile_a"), df, ["profile_a"], spread_by=[name]
        )

    def _with_group_counts(self, pairs: DataFrame, sides: str = "ab") -> DataFrame:
        for side in sides:
            other_side = "ab".replace(side, "")
            lookup = self._counts.toDF(f"item_{side}", f"n_groups_{side}")
            pairs = join_skewed(
                pairs,
                lookup,
                [f"item_{side}"],
                spread_by=[f"item_{other_side}"],
                hot=self._hot_items,
            )
        return pairs

    def all_pairs(self) -> DataFrame:
        """Return counts for every qualifying pair ``item_a < item_b``, with ``n_groups_a`` and ``n_groups_b``."""
        pairs = self.near.drop("n_large")
        if self.far is not None:
            left_expanded = materialize(self._for_each_item(self.far, "one"))
            expanded = join_skewed(
                left_expanded,
                self.profiles.toDF("other", "profile_b"),
                ["profile_b"],
                spread_by=["one"],
            )
            item_pairs = expanded.filter("profile_a < profile_b OR one < other").select(
                least("one", "other"),
                greatest("one", "other"),
                "n_shared",
                "least",
                "greatest",
            )
            pairs = pairs.union(
                item_pairs.toDF(*pairs.columns).join(
                    pairs, _ITEM_PAIR_KEYS, "left_anti"
                )
            )
        return self._with_group_counts(pairs)

    def covering_pairs(self) -> DataFrame:
        """Return directed pairs that include, for each ``item_a``, every matching ``item_b`` or one that dominates it.

        An item dominates another if it has no more groups in total and shares with ``item_a`` every group that the
        other does. The item with the fewest groups in a profile therefore dominates all items of that profile that
        share no small group with ``item_a``. Each pair includes ``n_shared`` and ``n_groups_b``.
        """
        pairs = _symmetrize_pairs(self.near, _ITEM_PAIR_KEYS, _ITEM_PAIR_KEYS)
        if self.far is not None:
            profile_items = self.profiles.join(self._counts, "item").toDF(
                "item_b", "profile_b", "n_groups"
            )
            representatives = top_n_per_key(
                profile_items, ["profile_b"], ["n_groups", "item_b"], 2
            )
            candidates = join_skewed(
                _symmetrize_pairs(self.far, _PROFILE_PAIR_KEYS, _PROFILE_PAIR_KEYS),
                representatives,
                ["profile_b"],
            )
            # A profile's top-ranked item cannot pair with itself, so also keep the second for same-profile pairs.
            expanded = self._for_each_item(
                candidates.filter("place = 1 OR profile_a = profile_b"), "item_a"
            )
            pairs = pairs.union(
                expanded.filter("item_a != item_b").select(*pairs.columns)
            )
            pairs = pairs.groupBy(*_ITEM_PAIR_KEYS).agg(
                F.max("n_shared").alias("n_shared")
            )
        return self._with_group_counts(pairs, "b")

    def closest_pairs(self, n: int) -> DataFrame:
        """Return directed pairs that include the top ``n`` ``item_b`` for each ``item_a`` by Jaccard similarity.

        Among items that share the same number of large groups with a profile, only those with the fewest groups (ties
        broken by lowest id) can reach the top ``n``, unless they also share a small group. The rest are pruned.
        """
        similarity = expr("n_shared / (n_groups_a + n_groups_b - n_shared)")
        scored = self._with_group_counts(self.near).withColumn("similarity", similarity)
        scored = _symmetrize_pairs(
            scored, _ITEM_PAIR_KEYS, _ITEM_PAIR_KEYS, "similarity"
        )
        pairs = top_n_per_key(
            scored, ["item_a"], [desc("similarity"), "item_b"], n
        ).select(*_ITEM_PAIR_KEYS, "n_shared")
        if self.far is not None:
            order_by = ["n_groups", "item_b"]
            profile_items = self.profiles.join(self._counts, "item").toDF(
                "item_b", "profile_b", "n_groups"
            )
            representatives = top_n_per_key(
                profile_items, ["profile_b"], order_by, n + 1
            )
            candidates = join_skewed(
                _symmetrize_pairs(self.far, _PROFILE_PAIR_KEYS, _PROFILE_PAIR_KEYS),
                representatives,
                ["profile_b"],
            )
            top_candidates = top_n_per_key(
                candidates, ["profile_a", "n_shared"], order_by, n + 1
            )
            expanded = self._for_each_item(top_candidates, "item_a")
            pairs = pairs.union(
                expanded.filter("item_a != item_b").select(*pairs.columns)
            )
            pairs = pairs.groupBy(*_ITEM_PAIR_KEYS).agg(
                F.max("n_shared").alias("n_shared")
            )
        return self._with_group_counts(pairs)
