"""Helpers for text batches stored as ragged arrays: a flat array of values plus ``n + 1`` offsets for ``n`` texts."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, an odd constant with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment (text) that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array at ``offsets`` into an Arrow binary array, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array with one element per row."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<i4"), sizes_to_offsets(
        [len(text) for text in texts]
    )


def dictionary_encode_parts(
    parts: pa.ListArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Flatten and dictionary-encode the words or lines of each text, dropping empty strings."""
    flat = parts.flatten()
    non_empty = pc.binary_length(flat).to_numpy() > 0
    sizes = segment_sum(non_empty, sizes_to_offsets(parts.value_lengths().to_numpy()))
    return flat.filter(non_empty).dictionary_encode(), sizes_to_offsets(sizes)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase each text and split it on whitespace, returning dictionary-encoded words and offsets."""
    return dictionary_encode_parts(pc.utf8_split_whitespace(pc.utf8_lower(texts)))


def hash_columns(columns: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
    """Compute a 64-bit hash per row across the given integer columns."""
    hashes = np.full(n_rows, _HASH_MULTIPLIER)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


class CharLookupTable:
    """Memoized lookup table that applies a character-to-positive-integer function to arrays of code points."""

    def __init__(self, function: Callable[[str], int], dtype: type):
        self._function = function
        self._table = np.zeros(0x110000, dtype)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._table[code_points]
        if values.all():
            return values
        uncached = np.unique(code_points[values == 0])
        self._table[uncached] = [
            self._function(chr(code_point)) for code_point in uncached
        ]
        return self._table[code_points]
