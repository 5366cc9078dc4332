"""Test that histogram-based packing matches per-chunk best-fit decreasing and preserves every token."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm.packing import (
    assemble_sequences,
    assign_slots,
    tokenize_into_chunks,
    plan_slots,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, create_df

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_contiguous_loads(slots) -> list[int]:
    loads = Counter()
    for sequence_id, offset, length in sorted(slots):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    slots = [
        (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_slots(histogram, 24)
        for n in range(run.range_stop - run.range_start)
    ]
    assert Counter(slot[2] for slot in slots) == histogram
    assert get_contiguous_loads(slots) == best_fit_loads(
        list(Counter(histogram).elements()), 24
    )


def test_plan_stays_small_for_a_trillion_chunks():
    assert (
        len(plan_slots({length: 10**12 // (length + 7) for length in range(1, 2049)}))
        < 30_000
    )


def test_assigns_one_slot_per_chunk_regardless_of_partitioning(spark, either_size):
    lengths = (
        [5] * 150 + [32] * 40 + np.random.default_rng(0).integers(1, 33, 200).tolist()
    )
    rows = [(doc_id, 0, length, "kept", -1) for doc_id, length in enumerate(lengths)]
    rows += [rows[0], (None, 0, 5, None, None)]
    chunks_df = create_df(spark, rows, f"{PIECE_SCHEMA}, rank string, offset int")
    assignments = assign_slots(chunks_df, 32).collect()
    assert_same_rows([row[:4] for row in assignments], [row[:4] for row in rows])
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in assignments
    )
    assert loads == best_fit_loads([row[2] for row in rows], 32)
    assert_same_rows(assign_slots(chunks_df.repartition(3), 32).collect(), assignments)


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        assign_slots(create_df(spark, [(1, 0, length), (2, 0, 4)], PIECE_SCHEMA), 32)


def test_splits_only_long_documents_with_remainder_in_first_chunk(spark, ids_of):
    rows = EDGE_CASE_ROWS + [(100 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 0], "<u4")
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected += [
            (doc_id, n, a, b - a, ids[a:b].tobytes())
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert_same_rows(
        tokenize_into_chunks(documents(spark, rows), 64).collect(), expected
    )


def test_documents_can_be_reconstructed_from_sequences(spark, ids_of):
    texts = [None, "", *(prose(n, 3 * n) for n in range(40))]
    chunks_by_doc = defaultdict(dict)
    chunks_df = tokenize_into_chunks(
        documents(spark, list(enumerate(texts))), 100, end_id=50_256
    )
    for sequence in assemble_sequences(assign_slots(chunks_df, 100)).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert len(ids) <= 100
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.piece] = ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    reconstructed = [
        sum((ids for _, ids in sorted(chunks_by_doc[doc_id].items())), [])
        for doc_id in range(len(texts))
    ]
    assert reconstructed == [[*ids_of(text), 50_256] for text in texts]
    assert (
        assemble_sequences(
            assign_slots(tokenize_into_chunks(documents(spark, [])))
        ).collect()
        == []
    )
