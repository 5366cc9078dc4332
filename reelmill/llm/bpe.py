"""Byte-level BPE encoding and decoding (Sennrich, Haddow and Birch, ACL 2016; Radford et al., 2019).

Both run as a single scan with no shuffle. Their output matches that of the ``tokenizers`` library for the
same tokenizer file.
"""

import json
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from reelmill.llm.arrays import to_binary_array, flatten_bytes
from reelmill.llm.corpus import select_id_and_text
from reelmill.llm.executors import Columns, map_batches
from reelmill.llm.tokens import (
    BatchEncoder,
    WordCache,
    make_batch_encoder,
    flatten_token_ids,
    is_plain_byte_level,
    read_tokenizer,
)

# Byte-level pre-tokenization pattern. Merges never cross match boundaries.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Maps a pair of token ids to (merge rank, merged token id).
Merges = dict[tuple[int, int], tuple[int, int]]

_DELETED = -1
_DECODED_SCHEMA = "doc_id bigint, token_ids binary, text string"


def _build_byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible bytes map to themselves, the rest to U+0100 and up."""
    spare_code_points = count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(spare_code_points)
        )
        for byte in range(256)
    ]


def split_words(text: str) -> list[str]:
    """Split on ``WORD_PATTERN``, deferring to ``tokenizers`` for characters not in Python's Unicode database."""
    if text.isascii() or "Cn" not in map(unicodedata.category, text):
        return WORD_PATTERN.findall(text)
    return [
        text[start:stop]
        for _, (start, stop) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def merge_symbols(ids: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges to a word's symbols in O(n log n), lowest rank first and breaking ties left to right.

    The symbols form a doubly linked list terminated by a sentinel. The heap uses lazy deletion: entries made
    stale by an earlier merge are skipped when popped.
    """
    symbols = [*ids, _DELETED]
    prev_index = list(range(-1, len(ids)))
    next_index = list(range(1, len(ids) + 2))
    heap = [
        (merges[pair], left)
        for left, pair in enumerate(pairwise(ids))
        if pair in merges
    ]
    heapify(heap)
    while heap:
        merge, left = heappop(heap)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        symbols[left], symbols[right] = merge[1], _DELETED
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        for first, second in ((prev_index[left], left), (left, next_index[left])):
            if candidate := merges.get((symbols[first], symbols[second])):
                heappush(heap, (candidate, first))
    return [symbol for symbol in symbols if symbol != _DELETED]


def _read_supported_tokenizer(path: str | None) -> str:
    tokenizer_json = read_tokenizer(path)
    config = json.loads(tokenizer_json)
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or not is_plain_byte_level(config)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    return tokenizer_json


@lru_cache(maxsize=1)
def _build_encoder(tokenizer_json: str) -> BatchEncoder:
    config = json.loads(tokenizer_json)
    vocabulary = config["model"]["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = {
        (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
        for rank, (a, b) in enumerate(pairs)
    }
    byte_ids = [vocabulary[character] for character in _build_byte_alphabet()]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    added_token_pattern = regex.compile(r"(\L<added>)", added=list(added_tokens))

    def encode_text(text: str) -> list[int]:
        ids = []
        for segment in added_token_pattern.split(text) if added_tokens else [text]:
            if segment in added_tokens:
                ids.append(added_tokens[segment])
                continue
            for word in split_words(segment):
                ids += merge_symbols([byte_ids[byte] for byte in word.encode()], merges)
        return ids

    return WordCache(make_batch_encoder(encode_text), added_tokens)


@lru_cache(maxsize=1)
def _build_token_bytes_table(tokenizer_json: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    config = json.loads(tokenizer_json)
    char_to_byte = {
        character: byte for byte, character in enumerate(_build_byte_alphabet())
    }
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )


def _decode_ids(tokenizer_json: str, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    token_bytes = _build_token_bytes_table(tokenizer_json)
    data, token_offsets = flatten_bytes(
        token_bytes.take(ids.clip(max=len(token_bytes) - 1))
    )
    return [
        text.decode(errors="replace")
        for text in to_binary_array(data, token_offsets[offsets]).to_pylist()
    ]


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates and rows with a null id.

    Null or empty text yields no ids. There is no truncation and no special tokens are inserted; an added token
    that appears in the text is encoded as its id.
    """
    tokenizer_json = _read_supported_tokenizer(tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], to_binary_array(
            *_build_encoder(tokenizer_json)(batch["text"])
        )

    return map_batches(
        select_id_and_text(docs), encode_batch, "doc_id bigint, token_ids binary"
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text`` for every row.

    Null ``token_ids`` decode to an empty string, unknown ids are skipped and truncated UTF-8 sequences become U+FFFD.
    """
    tokenizer_json = _read_supported_tokenizer(tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["token_ids"],
            _decode_ids(tokenizer_json, *flatten_token_ids(batch["token_ids"])),
        )

    return map_batches(
        encoded.select("doc_id", "token_ids"), decode_batch, _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
    tokenizer_json = _read_supported_tokenizer(tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        encoded = _build_encoder(tokenizer_json)(batch["text"])
        return (
            batch["doc_id"],
            to_binary_array(*encoded),
            _decode_ids(tokenizer_json, *encoded),
        )

    return map_batches(select_id_and_text(docs), round_trip_batch, _DECODED_SCHEMA)
