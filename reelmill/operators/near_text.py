"""Exact similarity join of strings within edit distance 1, implemented as an equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

# Strings up to this length use one-character segments, so only true matches share a join key. Longer
# strings use longer segments, which keeps the cost linear in their length.
MAX_SEGMENTS = 64


def _build_masked_join_keys(
    texts: DataFrame, column: str, length_deltas: list[int]
) -> DataFrame:
    """Build one join key per candidate match length and segment by hashing the text with that segment masked."""
    text = col(column)
    length = col("_length")
    segment = col("_segment")
    n_segments = greatest(least(length, lit(MAX_SEGMENTS)), lit(1))
    prefix_length = floor(segment * length / n_segments).cast("int")
    suffix_length = length - floor((segment + 1) * length / n_segments).cast("int")
    return (
        texts.withColumn(
            "_length",
            explode(array(*(F.length(text) + delta for delta in length_deltas))),
        )
        .withColumn(
            "_segment", explode(sequence(lit(0).cast("bigint"), n_segments - 1))
        )
        .select(
            column,
            xxhash64(
                length,
                segment,
                F.left(text, prefix_length),
                F.right(text, suffix_length),
            ).alias("_key"),
        )
    )


def find_pairs_within_one_edit(left: DataFrame, right: DataFrame | str) -> DataFrame:
    """Return all string pairs within one code point insertion, deletion or substitution, with ``edits`` of 0 or 1.

    Each side must have a single string column, and the two names must differ. One edit affects only one
    segment of the right string, so no pair is missed. Inputs are deduplicated before the join.

    For a self-join, pass the second output column's name as ``right``. This pairs non-identical strings in both
    directions. Only the shorter string then probes for the longer, and both sides reuse one shuffle.
    """
    is_self_join = isinstance(right, str)
    (left_name,), (right_name,) = left.columns, (
        [right] if is_self_join else right.columns
    )
    left_keys = _build_masked_join_keys(
        left.dropna().distinct().toDF("text"),
        "text",
        [0, 1] if is_self_join else [-1, 0, 1],
    )
    right_keys = (
        left_keys
        if is_self_join
        else _build_masked_join_keys(
            right.dropna().distinct().toDF("text"), "text", [0]
        )
    )
    # Force a sort-merge join: Spark's size estimates ignore the exploded keys, so it could wrongly broadcast.
    joined = left_keys.alias("a").join(right_keys.alias("b").hint("merge"), "_key")
    joined = joined.filter("a.text != b.text") if is_self_join else joined
    candidates = (
        joined.select("a.text", "b.text").toDF(left_name, right_name).distinct()
    )
    return candidates.withColumn("edits", levenshtein(left_name, right_name, 1)).filter(
        col("edits") >= 0
    )
