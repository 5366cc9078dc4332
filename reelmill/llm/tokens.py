"""Batch tokenization with a word-level cache that avoids re-encoding repeated words.

A ``token_ids`` column is binary: packed little-endian uint32 values, readable with ``numpy.frombuffer(ids, "<u4")``.
This lets Spark serialize it as one value rather than element by element. ``ids_as_array`` converts it to an array.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from reelmill.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from reelmill.llm.executors import map_column

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Limits for each Python worker's LRU word cache. Words longer than MAX_CACHED_WORD_BYTES are not cached.
CACHE_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 1_000

# Maps a batch of texts to their concatenated token ids and the offsets of each text.
BatchEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON, by default from ``TOKENIZER_DIR``. Executors do not need access to the file."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer splits unmodified text with the byte-level regex, so words encode independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def make_batch_encoder(encode_text: Callable[[str], Sequence[int]]) -> BatchEncoder:
    """Return a ``BatchEncoder`` that calls ``encode_text`` on each text."""

    def encode_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(encode_text, texts.to_pylist()))
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), sizes_to_offsets(
            list(map(len, encoded))
        )

    return encode_batch


def flatten_token_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids of a ``token_ids`` column and the offsets of each row."""
    data, offsets = flatten_bytes(token_ids)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])


class WordCache:
    """A batch encoder for plain byte-level tokenizers that keeps an LRU cache of words and encodes only the misses.

    Texts are split only where the byte-level regex is guaranteed to split (at the start of whitespace, and between
    a letter and punctuation) and never inside an added token. The ids therefore match those of the unsplit text.
    """

    def __init__(self, encode_words: BatchEncoder, added_tokens: Iterable[str]):
        self._encode_words = encode_words
        added_token_chars = set("".join(added_tokens))
        self._blanks = _build_byte_mask(set(" \n") - added_token_chars)
        self._punctuation = _build_byte_mask(
            set(string.punctuation) - added_token_chars
        )
        self._letters = _build_byte_mask(string.ascii_letters)
        self._known = pa.record_batch(
            [pa.array([], pa.large_binary())] * 2, ["word", "ids"]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero((self._blanks | self._punctuation)[data])
        prev1, prev2, prev3 = (
            data[np.maximum(candidates - lag, 0)] for lag in (1, 2, 3)
        )
        # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
        may_follow_whitespace = (
            (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = np.where(
            self._blanks[data[candidates]], ~may_follow_whitespace, self._letters[prev1]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, marking the cacheable ones as most recently used."""
        word_indices = pc.index_in(self._known["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        encoded_misses = to_binary_array(
            *self._encode_words(words.take(misses).cast(pa.large_string()))
        )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(words))
        ids = pa.concat_arrays(
            [self._known["ids"].filter(word_indices.is_valid()), encoded_misses]
        ).take(order)

        is_cacheable = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_BYTES)
        recent_entries = pa.record_batch([words, ids], ["word", "ids"]).filter(
            is_cacheable
        )
        self._known = pa.concat_batches(
            [recent_entries, self._known.filter(word_indices.is_null())]
        ).slice(0, CACHE_WORDS)
        return ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_token_ids(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> BatchEncoder:
    """Return an encoder backed by the ``tokenizers`` library, without special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, ID_TYPE)]
        word_indices = [np.empty(0, np.int64)]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words.slice(start, WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            word_indices.append(start + np.array(encoding.word_ids, np.int64))
        return np.concatenate(ids), sizes_to_offsets(
            np.bincount(np.concatenate(word_indices), minlength=len(words))
        )

    config = json.loads(tokenizer_json)
    if is_plain_byte_level(config):
        return WordCache(
            encode_words, [token["content"] for token in config["added_tokens"]]
        )
    return make_batch_encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )


def encode_with_eos(
    texts: pa.Array, tokenizer_json: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a batch of texts, appending ``end_id`` to each, and return the concatenated ids and their offsets."""
    ids, offsets = library_encoder(tokenizer_json)(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def ids_as_array(token_ids: Column) -> Column:
    """Convert a binary ``token_ids`` column to ``array<bigint>``. Nulls become empty arrays."""

    def unpack(values: pa.Array) -> list[pa.Array]:
        ids, offsets = flatten_token_ids(values)
        return [pa.ListArray.from_arrays(offsets, ids.astype(np.int64))]

    return map_column(token_ids, unpack, "ids array<bigint>")["ids"]
