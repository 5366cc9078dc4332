"""Test that resharding minimizes data movement, rewrites only the files it splits, and preserves every row."""

from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm.resharding import Shards, reshard
from reelmill.llm.transfers import plan_transfers
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows

AMOUNTS = st.lists(st.integers(0, 4), min_size=1, max_size=4)


def row_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 16


def read_and_verify_shards(spark, shards: Shards) -> list:
    """Return all rows, asserting that slots are contiguous and that the recorded shard sizes match the data."""
    rows = shards.read(spark).orderBy("shard", "slot").collect()
    row_counts = Counter()
    sizes = Counter()
    for row in rows:
        assert row.slot == row_counts[row.shard]
        row_counts[row.shard] += 1
        sizes[row.shard] += row_size_bytes(row.text)
    assert sizes == shards.sizes()
    return rows


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(AMOUNTS, AMOUNTS, st.lists(st.sampled_from("ab"), min_size=4, max_size=4))
def test_transfer_cost_matches_brute_force_optimum(sizes, capacities, zones):
    capacities[-1] += max(sum(sizes) - sum(capacities), 0)
    source_shards = [shard for shard, size in enumerate(sizes) for _ in range(size)]

    def transfer_cost(src: int, dst: int) -> int:
        return 0 if src == dst else 1 if zones[src] == zones[dst] else 5

    @cache
    def min_cost(n_assigned: int, remaining: tuple) -> int:
        if n_assigned == len(source_shards):
            return 0
        options = (
            (dst, (*remaining[:dst], free - 1, *remaining[dst + 1 :]))
            for dst, free in enumerate(remaining)
            if free
        )
        return min(
            transfer_cost(source_shards[n_assigned], dst)
            + min_cost(n_assigned + 1, rest)
            for dst, rest in options
        )

    transfers = plan_transfers(
        dict(enumerate(sizes)), capacities, dict(enumerate(zones)), zone_cost=5
    )
    assert sum(transfer_cost(src, dst) * n for src, dst, n in transfers) == min_cost(
        0, tuple(capacities)
    )
    assert all(
        sum(n for src, _, n in transfers if src == shard) == size
        for shard, size in enumerate(sizes)
    )
    assert all(
        sum(n for _, dst, n in transfers if dst == shard) <= capacity
        for shard, capacity in enumerate(capacities)
    )


def test_planner_scales_to_many_shards_and_rejects_insufficient_capacity():
    transfers = plan_transfers(
        dict.fromkeys(range(10_000), 11 * 10**9), [10**10] * 11_000
    )
    assert sum(n for src, dst, n in transfers if src != dst) == 10_000 * 10**9
    with pytest.raises(ValueError, match="there are 5"):
        plan_transfers({0: 5}, [2, 2])


def test_adding_shards_moves_only_excess_rows_and_preserves_other_slots(
    spark, tmp_path, either_size
):
    rows = [(n, prose(n % 200, 5 + n % 40)) for n in range(600)]
    documents(spark, rows).repartition(3).write.parquet(f"{tmp_path}/old 100% é")
    old = Shards.adopt(spark, f"{tmp_path}/old 100% é")
    new = reshard(spark, old, old.equal_capacities(5), f"{tmp_path}/new")
    before, after = (
        {row.doc_id: row for row in read_and_verify_shards(spark, shards)}
        for shards in (old, new)
    )

    max_row_bytes = max(row_size_bytes(text) for _, text in rows)
    total_bytes = old.sizes().total()
    assert sorted(row[:2] for row in after.values()) == rows
    assert all(
        abs(new.sizes()[shard] - total_bytes / 5) <= 1.5 * max_row_bytes
        for shard in range(5)
    )
    moved_bytes = sum(
        row_size_bytes(text) for doc_id, text in rows if after[doc_id] != before[doc_id]
    )
    assert moved_bytes == new.sizes()[3] + new.sizes()[4]
    assert Shards.open(spark, f"{tmp_path}/new") == new


def test_rewrites_only_split_files(spark, tmp_path):
    spark.range(0, 40, numPartitions=4).selectExpr(
        "id AS doc_id", "'four' AS text"
    ).write.parquet(f"{tmp_path}/old")
    old = Shards.adopt(spark, f"{tmp_path}/old")
    new = reshard(spark, old, [200, 100, 500], f"{tmp_path}/new")
    assert [
        old_file.uri in {new_file.uri for new_file in new.files}
        for old_file in old.files
    ] == [True, False, True, True]
    doc_ids = [row.doc_id for row in read_and_verify_shards(spark, new)]
    assert doc_ids == [*range(15), *range(20, 30), *range(15, 20), *range(30, 40)]
    assert reshard(spark, new, [200, 100, 500], f"{tmp_path}/again") == new
    with pytest.raises(FileExistsError):
        reshard(spark, old, [800], f"{tmp_path}/new")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_repeated_resharding_preserves_rows_and_columns(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    docs_df.write.parquet(f"{tmp_path}/old")
    shards = Shards.adopt(spark, f"{tmp_path}/old")
    for n_shards in (40, 3):
        shards = reshard(
            spark, shards, shards.equal_capacities(n_shards), f"{tmp_path}/{n_shards}"
        )
        assert_same_rows(
            [row[:-2] for row in read_and_verify_shards(spark, shards)],
            docs_df.collect(),
        )
        assert set(shards.sizes()) <= set(range(n_shards))
