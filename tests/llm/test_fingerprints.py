"""Test that the paragraph diff decoded from two fingerprints matches plain set differences."""

import random
import re

import pytest
from pyspark.sql.functions import col

from reelmill.llm import fingerprints
from reelmill.llm.fingerprints import (
    compare_fingerprints,
    compare_sketches,
    serialize_sketch,
    select_paragraphs_by_digest,
    sketch,
)
from tests.support import create_df, get_query_plan


def lines(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {number} é" for number in range(start, stop))


def split_paragraphs(text: str | None) -> set[str]:
    return {line.strip(" ") for line in (text or "").splitlines()} - {""}


def random_versions(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    return tuple(
        lines(1000 * seed + rng.randrange(30), 1000 * seed + rng.randrange(120))
        for _ in range(2)
    )


VERSION_PAIRS = [
    (lines(0, 20_000), lines(3, 20_002)),
    (lines(0, 3_000), lines(2_000, 6_000)),
    ("a\nb\na\n", " b\r\n\r\na"),
    (None, ""),
    (None, "a"),
    ("x" * 500_000, "x" * 500_001),
    *map(random_versions, range(150)),
]


def compare_versions(spark, version_pairs: list[tuple]):
    texts_df = create_df(spark, version_pairs, "old string, new string")
    sketches_df = texts_df.withColumns(
        {"a": sketch(col("old")), "b": sketch(col("new"))}
    )
    fingerprint_cols = {
        "print_a": serialize_sketch(col("a")),
        "print_b": serialize_sketch(col("b")),
    }
    return sketches_df.withColumns(
        {**fingerprint_cols, "change": compare_sketches(col("a"), col("b"))}
    ).select(
        "old",
        "new",
        *fingerprint_cols,
        "change",
        compare_fingerprints(col("print_a"), col("print_b")).alias("from_prints"),
        select_paragraphs_by_digest(col("old"), col("change.removed")).alias("removed"),
        select_paragraphs_by_digest(col("new"), col("change.added")).alias("added"),
    )


@pytest.fixture(scope="module")
def compared(spark) -> list:
    return compare_versions(spark, VERSION_PAIRS).collect()


def test_diff_and_jaccard_similarity_are_exact(compared):
    for row in compared:
        old = split_paragraphs(row.old)
        new = split_paragraphs(row.new)
        assert (set(row.removed), set(row.added)) == (old - new, new - old)
        assert row.change.complete and row.change.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.print_a == row.print_b) == (old == new)


def test_table_width_grows_only_for_large_diffs(compared):
    small_diff, large_diff = compared[:2]
    assert (
        small_diff.change.width == fingerprints.INITIAL_WIDTH
        and len(small_diff.print_a) < 4_200
    )
    assert (
        large_diff.change.width
        == fingerprints.INITIAL_WIDTH * fingerprints.WIDTH_GROWTH_FACTOR**2
    )


def test_serialized_fingerprints_match_sketches_or_report_incomplete(compared):
    for row in compared:
        if row.change.width == fingerprints.INITIAL_WIDTH:
            assert row.from_prints == row.change
        else:
            assert (row.from_prints.complete, row.from_prints.likeness) == (False, None)


def test_handles_empty_input_and_avoids_shuffles_and_python_udfs(spark):
    assert compare_versions(spark, []).collect() == []
    sketches_df = spark.range(1).select(sketch(col("id").cast("string")).alias("a"))
    assert not re.search(
        "Python|Arrow|Exchange",
        get_query_plan(sketches_df.select(compare_sketches(col("a"), col("a")))),
    )
