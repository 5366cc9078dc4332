"""Test that the BPE encoder and the word cache match the tokenizers library's token IDs for whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reelmill.llm import bpe, tokens
from reelmill.llm.tokens import ids_as_array, library_encoder, read_tokenizer
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, create_df, get_query_plan

TOKENIZER_JSON = read_tokenizer()
WORD_TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'.,!<|>é漢7a",
    "'s",
    "'ll",
    "re",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    max_size=5,
)


def encode_all(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("encoder_for", [bpe._build_encoder, library_encoder])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_encoding_matches_library_for_arbitrary_text(ids_of, encoder_for, texts):
    assert encode_all(encoder_for(TOKENIZER_JSON), texts) == list(map(ids_of, texts))


def test_encoding_matches_library_for_recent_unicode_characters(ids_of):
    texts = [f"{character}'s" for character in "\u0558\ua7ce\u1c89"]
    assert encode_all(bpe._build_encoder(TOKENIZER_JSON), texts) == list(
        map(ids_of, texts)
    )


def test_full_word_cache_does_not_change_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_WORDS", 20)
    for text in map(prose, range(3)):
        assert encode_all(library_encoder(TOKENIZER_JSON), [text]) == [ids_of(text)]


def test_non_byte_level_tokenizer_encodes_whole_texts():
    expected = (
        Tokenizer.from_file(WORD_TOKENIZER)
        .encode(prose(0), add_special_tokens=False)
        .ids
    )
    assert encode_all(
        library_encoder(read_tokenizer(WORD_TOKENIZER)), [prose(0), ""]
    ) == [expected, []]


def test_merges_apply_by_rank_then_left_to_right():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [123]
    assert bpe.merge_symbols([1, 1, 1], merges) == [11, 1]
    assert bpe.merge_symbols([1, 1, 2, 1, 1, 2, 3], merges) == [1, 12, 11, 23]
    assert bpe.merge_symbols([], merges) == []


def test_edge_case_rows_round_trip_without_shuffle(spark, ids_of):
    decoded_df = bpe.decode(bpe.encode(documents(spark, EDGE_CASE_ROWS)))
    assert "Exchange" not in get_query_plan(decoded_df)
    actual = decoded_df.select(
        "doc_id", ids_as_array(col("token_ids")), "text"
    ).collect()
    assert_same_rows(
        actual, [(doc_id, ids_of(text), text or "") for doc_id, text in EDGE_CASE_ROWS]
    )
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_decoding_matches_library_for_arbitrary_ids(spark, tokenizer):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.choice([*range(400), 50_256, 60_000], 12).tolist() for _ in range(200)
    ]
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in enumerate(id_lists)
    ]
    decoded_df = bpe.decode(
        create_df(spark, [*rows, (None, None)], "doc_id bigint, token_ids binary")
    ).drop("token_ids")
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert_same_rows(decoded_df.collect(), [*enumerate(expected), (None, "")])


def test_encode_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), WORD_TOKENIZER)
