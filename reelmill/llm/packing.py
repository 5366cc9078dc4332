"""Best-fit packing of documents into training sequences, planned from a histogram of chunk lengths.

Best-fit decreasing (Ding et al., ICML 2024) treats chunks of equal length as interchangeable, so it can run on their
counts (Krell et al., 2021). The plan size depends on the sequence capacity rather than the corpus size. Each chunk
is then assigned a slot by its rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmill.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from reelmill.llm.corpus import select_id_and_text
from reelmill.llm.executors import Columns, map_batches
from reelmill.llm.lookups import join_lookup, join_ranges, create_local_table
from reelmill.llm.tokens import encode_with_eos, read_tokenizer
from reelmill.workspace import materialize

CAPACITY = 2048
# Target chunks per ranking block, and maximum blocks per length. Blocks grow once that maximum is reached.
BLOCK_PIECES = 256
BLOCKS_PER_LENGTH = 2**16


class SlotRun(NamedTuple):
    """Slots for a rank range of equal-length chunks: ``per_sequence`` adjacent slots in each of consecutive sequences."""

    length: int
    range_start: int
    range_stop: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[SlotRun]:
    """Run best-fit decreasing bin packing on ``histogram[length]`` chunks of each length.

    Consecutive sequences with the same layout are filled as a group. Each length splits at most two such groups.
    """
    runs = []
    open_bins = [(capacity, 0, sum(histogram.values()))]
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_chunks:
            free_space, first_sequence, n_sequences = open_bins.pop(
                bisect_left(open_bins, (length,))
            )
            per_sequence = min(free_space // length, n_chunks - rank)
            n_used = min(n_sequences, (n_chunks - rank) // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            if n_used < n_sequences:
                insort(
                    open_bins,
                    (free_space, first_sequence + n_used, n_sequences - n_used),
                )
            if per_sequence * length < free_space:
                insort(
                    open_bins,
                    (free_space - per_sequence * length, first_sequence, n_used),
                )
    return runs


def tokenize_into_chunks(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents into chunks with columns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    The EOS token ``end_id`` is appended to each text, so a null or empty text yields one chunk of length 1. Only
    documents longer than ``capacity`` are split, and only their first chunk may be shorter than ``capacity``.
    Every row is processed, including those with null or duplicate ids.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encode_with_eos(batch["text"], tokenizer_json, end_id)
        chunk_offsets = sizes_to_offsets((np.diff(offsets) + capacity - 1) // capacity)
        doc_idx = offsets_to_segment_ids(chunk_offsets)
        chunk_idx = np.arange(len(doc_idx))
        boundaries = np.append(
            0,
            offsets[doc_idx + 1]
            - (chunk_offsets[doc_idx + 1] - chunk_idx - 1) * capacity,
        )
        idx_in_doc = chunk_idx - chunk_offsets[doc_idx]
        start = boundaries[:-1] - offsets[doc_idx]
        return (
            batch["doc_id"].take(doc_idx),
            idx_in_doc,
            start,
            np.diff(boundaries),
            to_binary_array(token_ids, boundaries),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return map_batches(select_id_and_text(docs), chunk_batch, schema)


def _rank_within_length(stored: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a contiguous ``rank`` per length. Frequent lengths are hashed into many blocks to avoid task skew."""
    block_counts = [
        (length, min(n // BLOCK_PIECES + 1, BLOCKS_PER_LENGTH))
        for length, n in histogram.items()
    ]
    joined_df = join_lookup(
        stored,
        create_local_table(
            stored.sparkSession, block_counts, "length bigint, n_blocks bigint"
        ),
        ["length"],
    )
    salted_df = joined_df.withColumn(
        "block", pmod(xxhash64("row.doc_id", "row.piece"), "n_blocks")
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "block")
        .count()
        .select("length", "block", block_offset.alias("base"))
    )
    rank_in_block = row_number().over(
        Window.partitionBy("length", "block").orderBy(
            "row.doc_id", "row.piece", "serial"
        )
    )
    return salted_df.join(offsets_df, ["length", "block"]).withColumn(
        "rank", col("base") + rank_in_block - 1
    )


def assign_slots(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Chunks need ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other length raises
    ``ValueError``. Other columns are shuffled once and preserved, but an existing ``sequence_id`` or ``offset`` is
    overwritten. Duplicate chunks each get their own slot. The result does not depend on the input partitioning.
    """
    length = col("length").cast("bigint").alias("length")
    row_id = monotonically_increasing_id().alias("serial")
    materialized_df = materialize(
        chunks.select(struct("*").alias("row"), length, row_id)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} bigint" for name in SlotRun._fields)
    ranked_df = _rank_within_length(materialized_df, histogram)
    assigned_df = join_ranges(
        ranked_df, col("rank"), plan_slots(histogram, capacity), schema
    )
    sequence_id = expr("first_sequence + (rank - range_start) div per_sequence")
    offset = expr("first_offset + (rank - range_start) % per_sequence * length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Concatenate chunks into rows of ``sequence_id``, unpadded ``token_ids``, and ``pieces`` for attention masks."""
    chunk_struct = struct("offset", "length", "doc_id", "piece", "token_ids")
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk_struct)).alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        transform("pieces", lambda chunk: chunk.dropFields("token_ids")).alias(
            "pieces"
        ),
    )
