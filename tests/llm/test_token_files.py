"""Test that token files store every document's token IDs in order and can be read with Spark or a memory map."""

from itertools import accumulate

import numpy as np
import pytest

from reelmill.llm.token_files import TokenFiles, write_token_files
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows


@pytest.fixture
def many_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(("end_id", "token_type"), [(0, "<u2"), (70_000, "<u4")])
def test_writes_flat_arrays_sorted_by_doc_id(
    spark, tmp_path, ids_of, many_parts, end_id, token_type
):
    output_dir = tmp_path / "token files é"
    rows = [(n * 37 % 101 - 50, prose(n, n)) for n in range(101)]
    token_files = write_token_files(
        documents(spark, rows), str(output_dir), end_id=end_id
    )
    expected = [[*ids_of(text), end_id] for _, text in sorted(rows)]
    starts = list(accumulate(map(len, expected), initial=0))[:-1]

    assert len(token_files.parts) > 1
    token_arrays = [
        np.memmap(output_dir / f"{part.name}.tokens", token_type, "r")
        for part in token_files.parts
    ]
    offsets = [
        part.token_base + np.fromfile(output_dir / f"{part.name}.offsets", "<u8")[:-1]
        for part in token_files.parts
    ]
    assert np.concatenate(token_arrays).tolist() == sum(expected, [])
    assert np.concatenate(offsets).tolist() == starts
    assert [ids.tolist() for ids in TokenFiles.open(str(output_dir))] == expected
    assert sorted(token_files.read(spark).select("doc_id", "start").collect()) == list(
        zip(range(-50, 51), starts)
    )


def test_edge_case_rows_round_trip(spark, tmp_path, ids_of):
    rows = EDGE_CASE_ROWS + [(20 + n, " a" * 400_000) for n in range(4)]
    actual = (
        write_token_files(documents(spark, rows), str(tmp_path))
        .read(spark)
        .orderBy("start")
        .collect()
    )
    ids_by_text = {
        text: np.array([*ids_of(text), 0], "<u4").tobytes()
        for text in {text for _, text in rows}
    }
    assert_same_rows(
        [(row.doc_id, row.token_ids) for row in actual],
        [(doc_id, ids_by_text[text]) for doc_id, text in rows],
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]


def test_ignores_orphaned_files_from_failed_tasks(spark, tmp_path):
    (tmp_path / "part-00000000-lost.tokens").write_bytes(b"half")
    token_files = write_token_files(documents(spark, [(1, None)]), str(tmp_path))
    assert token_files.read(spark).collect() == [(1, 0, 1, bytes(4))]


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    token_files = write_token_files(documents(spark, []), f"{tmp_path}/out")
    assert (len(token_files), token_files.read(spark).collect()) == (0, [])
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), f"{tmp_path}/out")
