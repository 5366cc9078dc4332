"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reelmill.llm.arrays import (
    CharLookupTable,
    to_code_points,
    dictionary_encode_parts,
    split_lowercase_words,
    offsets_to_segment_ids,
    segment_sum,
)
from reelmill.llm.corpus import sanitize_text
from reelmill.llm.executors import Columns, map_column

STATISTICS = (
    "n_chars",
    "letter_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "n_words",
    "word_length",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "echo_share",
    "repeated_pair_share",
    "n_lines",
    "line_length",
    "repeated_line_share",
    "sentence_line_share",
)

# Common prose punctuation. Any other character that is not a letter, digit or whitespace counts as a symbol.
PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。、，"
SENTENCE_END_PATTERN = r"""[.!?。"”»]\s*$"""
SHORT_WORD_CHARS = 3

_LOWER, _UPPER, _DIGIT, _BLANK, _PUNCTUATION, _SYMBOL, _N_CLASSES = range(1, 8)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    if character.isspace():
        return _BLANK
    return _PUNCTUATION if character in PUNCTUATION else _SYMBOL


_char_class_lookup = CharLookupTable(_classify_char, np.uint8)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _matches_regex(values: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(values, pattern).to_numpy(zero_copy_only=False)


def _distinct_and_max_counts(
    values: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct 32-bit values and the count of its most frequent value."""
    keys, counts = np.unique((text_ids << 32) + values, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=n_texts), max_counts


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(texts.to_pylist())
    bin_ids = offsets_to_segment_ids(offsets)
    bin_ids *= _N_CLASSES
    bin_ids += _char_class_lookup(code_points)
    counts = (
        np.bincount(bin_ids, minlength=len(texts) * _N_CLASSES)
        .reshape(-1, _N_CLASSES)
        .T
    )
    n_chars = np.diff(offsets)
    n_letters = counts[_LOWER] + counts[_UPPER]
    return {
        "n_chars": n_chars,
        "letter_share": _safe_ratio(n_letters, n_chars),
        "upper_share": _safe_ratio(counts[_UPPER], n_letters),
        "digit_share": _safe_ratio(counts[_DIGIT], n_chars),
        "punctuation_share": _safe_ratio(counts[_PUNCTUATION], n_chars),
        "symbol_share": _safe_ratio(counts[_SYMBOL], n_chars),
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded, offsets = split_lowercase_words(texts)
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    text_ids = offsets_to_segment_ids(offsets)
    n_words = np.diff(offsets)
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    has_letter = _matches_regex(encoded.dictionary, r"\pL")
    is_short = has_letter & (lengths <= SHORT_WORD_CHARS)
    n_distinct, max_counts = _distinct_and_max_counts(word_ids, text_ids, len(texts))
    bigram_ends = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
    bigram_ids = (
        pa.array((word_ids[bigram_ends - 1] << 32) + word_ids[bigram_ends])
        .dictionary_encode()
        .indices.to_numpy()
    )
    n_bigrams = np.maximum(n_words - 1, 0)
    n_consecutive_repeats = np.bincount(
        text_ids[bigram_ends],
        word_ids[bigram_ends] == word_ids[bigram_ends - 1],
        len(texts),
    )
    return {
        "n_words": n_words,
        "word_length": _safe_ratio(segment_sum(lengths[word_ids], offsets), n_words),
        "short_word_share": _safe_ratio(
            segment_sum(is_short[word_ids], offsets), n_words
        ),
        "letterless_word_share": _safe_ratio(
            segment_sum(~has_letter[word_ids], offsets), n_words
        ),
        "distinct_word_share": _safe_ratio(n_distinct, n_words),
        "top_word_share": _safe_ratio(max_counts, n_words),
        "echo_share": _safe_ratio(n_consecutive_repeats, n_bigrams),
        "repeated_pair_share": _safe_ratio(
            n_bigrams
            - _distinct_and_max_counts(bigram_ids, text_ids[bigram_ends], len(texts))[
                0
            ],
            n_bigrams,
        ),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded, offsets = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    line_ids = encoded.indices.to_numpy()
    n_lines = np.diff(offsets)
    return {
        "n_lines": n_lines,
        "line_length": _safe_ratio(
            segment_sum(
                pc.utf8_length(encoded.dictionary).to_numpy()[line_ids], offsets
            ),
            n_lines,
        ),
        "repeated_line_share": _safe_ratio(
            n_lines
            - _distinct_and_max_counts(
                line_ids, offsets_to_segment_ids(offsets), len(texts)
            )[0],
            n_lines,
        ),
        "sentence_line_share": _safe_ratio(
            segment_sum(
                _matches_regex(encoded.dictionary, SENTENCE_END_PATTERN)[line_ids],
                offsets,
            ),
            n_lines,
        ),
    }


def _compute_statistics(texts: pa.Array) -> Columns:
    stats = (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )
    return [stats[name].astype(np.float64) for name in STATISTICS]


def text_statistics(text: str | Column = "text") -> Column:
    """Return a struct column of ``STATISTICS``. All fields are 0 for null or empty text.

    ``echo_share`` is the fraction of words that repeat the previous word, ``repeated_pair_share`` is the fraction
    of bigrams seen earlier in the text, and ``sentence_line_share`` is the fraction of lines that end in
    sentence-ending punctuation.
    """
    return map_column(
        sanitize_text(text),
        _compute_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
    )
