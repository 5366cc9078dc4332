"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Text is normalized to lowercase words of letters and combining marks, each followed by one boundary symbol. A symbol's
context spans word boundaries and is padded with boundary symbols at the start of a text. N-grams are deduplicated
within a batch, so each is scored only once.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmill.llm.arrays import (
    CharLookupTable,
    to_code_points,
    hash_columns,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sum,
)

BOUNDARY = ord(" ")
# Unigrams back off to a uniform distribution over roughly the number of letters in Unicode.
ALPHABET_SIZE = 2**17
# Words per passage. Piecewise scoring can switch language at each passage boundary.
PASSAGE_WORDS = 16


def _char_to_symbol(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else BOUNDARY
    )


_symbol_lookup = CharLookupTable(_char_to_symbol, np.int32)


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    return hash_columns(ngrams.T, len(ngrams))


class NgramBatch:
    """The distinct n-grams in a batch of texts (one per row of ``grams``) and their positions in those texts."""

    def __init__(self, texts: Sequence[str], order: int):
        code_points, offsets = to_code_points([f"{text} " for text in texts])
        symbols = _symbol_lookup(code_points)
        in_word = symbols != BOUNDARY
        is_word_end = ~in_word & np.roll(in_word, 1)
        first_words = np.searchsorted(np.flatnonzero(is_word_end), offsets)
        is_passage_start = (
            np.arange(first_words[-1])
            - first_words[offsets_to_segment_ids(first_words)]
        ) % PASSAGE_WORDS == 0
        self._text_offsets = sizes_to_offsets(
            segment_sum(is_passage_start, first_words)
        )
        symbols = symbols[in_word | is_word_end]
        word_offsets = np.append(0, np.flatnonzero(symbols == BOUNDARY) + 1)
        self._passage_offsets = word_offsets[np.append(is_passage_start, True)]
        text_starts = word_offsets[first_words[first_words < first_words[-1]]]

        columns = [symbols]
        for _ in range(1, order):
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][text_starts] = BOUNDARY
        encoded = pa.array(hash_columns(columns, len(columns[0]))).dictionary_encode()
        self._gram_at = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.int64)
        unique_idx[self._gram_at] = np.arange(len(self._gram_at))
        self.grams = np.column_stack([column[unique_idx] for column in columns])

    def counts(self) -> np.ndarray:
        """Return the frequency of each n-gram across the batch."""
        return np.bincount(self._gram_at)

    def per_passage(self, values: np.ndarray) -> np.ndarray:
        """Sum per-n-gram values over each passage."""
        return segment_sum(values[self._gram_at], self._passage_offsets)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-passage values over each text."""
        return segment_sum(values, self._text_offsets)


class SortedLookupTable(NamedTuple):
    """A compact map from 64-bit hashes to numbers, using 12 bytes per entry."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        idx = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.values[idx], 0)


def _estimate_discount(counts: np.ndarray) -> float:
    n1, n2 = (np.count_nonzero(counts == frequency) + 1 for frequency in (1, 2))
    return n1 / (n1 + 2 * n2)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    levels: tuple[tuple[SortedLookupTable, SortedLookupTable], ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from the positive counts of the highest-order n-grams.

        Lower orders use continuation counts (the number of distinct preceding symbols), except that n-grams at the
        start of a text keep their raw frequency.
        """
        levels = []
        while ngrams.shape[1]:
            hashes, unique_idx, ngram_ids = np.unique(
                _hash_rows(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[unique_idx]
            counts = np.bincount(ngram_ids, counts)
            context_hashes, context_ids = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discount = _estimate_discount(counts)
            discounted_probs = SortedLookupTable(
                hashes, ((counts - discount) / totals[context_ids]).astype(np.float32)
            )
            backoff_weights = SortedLookupTable(
                context_hashes,
                (discount * np.bincount(context_ids) / totals).astype(np.float32),
            )
            levels.insert(0, (discounted_probs, backoff_weights))
            ngrams = ngrams[:, 1:]
            is_text_start = np.count_nonzero(ngrams[:, :2] == BOUNDARY, axis=1) == 2
            counts = np.where(is_text_start, counts, 1)
        return cls(tuple(levels))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        rows = np.arange(len(ngrams))
        for order, (discounted_probs, backoff_weights) in enumerate(
            self.levels, start=1
        ):
            backoff = backoff_weights.get(_hash_rows(ngrams[rows, -order:-1]))
            rows = rows[backoff > 0]
            backoff = backoff[backoff > 0]
            probs[rows] = (
                discounted_probs.get(_hash_rows(ngrams[rows, -order:]))
                + backoff * probs[rows]
            )
        return probs


class CrossEntropies(NamedTuple):
    """Bits per symbol for each text, under each model (``by_model``) and the best model per passage (``piecewise``)."""

    by_model: np.ndarray
    piecewise: np.ndarray
    lengths: np.ndarray


def compute_cross_entropies(
    texts: Sequence[str], models: Sequence[CharacterModel]
) -> CrossEntropies:
    """Compute the cross-entropies of each full text. A text with no symbols gets zero bits and a length of 1."""
    batch = NgramBatch(texts, len(models[0].levels))
    lengths = np.maximum(
        batch.per_text(batch.per_passage(np.ones(len(batch.grams)))), 1
    )
    bits = np.column_stack(
        [
            batch.per_passage(-np.log2(model.probabilities(batch.grams)))
            for model in models
        ]
    )
    return CrossEntropies(
        batch.per_text(bits) / lengths[:, None],
        batch.per_text(bits.min(axis=1)) / lengths,
        lengths,
    )
