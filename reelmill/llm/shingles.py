"""MinHash signatures (Broder, 1997) and exact Jaccard similarities over word shingles for a batch of texts.

A shingle is an n-gram of lowercase words. A text with fewer than n words has one shingle containing all of them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelmill.llm.arrays import (
    hash_columns,
    split_lowercase_words,
    sizes_to_offsets,
    offsets_to_segment_ids,
)

MINHASH_TYPE = np.dtype("<u2")
# Number of distinct shingles per batch when computing intersection sizes.
SHINGLE_BATCH_SIZE = 1024


def _shingle_columns(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the shingles as one zero-padded array per word position, and the shingle offsets of each text."""
    word_counts = np.diff(offsets)
    shingle_offsets = sizes_to_offsets(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    padded = np.insert(words, np.repeat(offsets[1:], shingle_size - 1), 0)
    shifts = offsets + np.arange(len(offsets)) * (shingle_size - 1) - shingle_offsets
    starts = (
        np.arange(shingle_offsets[-1]) + shifts[offsets_to_segment_ids(shingle_offsets)]
    )
    return (
        padded[starts + position] for position in range(shingle_size)
    ), shingle_offsets


def compute_minhashes(
    texts: pa.Array, shingle_size: int, n_hashes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a MinHash signature for each text, and a mask of the texts that contain any words.

    Values are reduced to 16 bits (b-bit MinHash; Li and König, WWW 2010). The extra collisions can only
    increase the estimated similarity.
    """
    words, offsets = split_lowercase_words(texts)
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    columns, offsets = _shingle_columns(
        word_hashes[words.indices.to_numpy()], offsets, shingle_size
    )
    shingle_hashes = hash_columns(columns, offsets[-1]).astype(np.uint32)
    has_words = np.diff(offsets) > 0

    starts = offsets[:-1][has_words]
    permuted = np.empty_like(shingle_hashes)
    minhashes = np.zeros((n_hashes, len(texts)), np.uint32)
    for row, (xor_mask, multiplier) in zip(
        minhashes,
        np.random.default_rng(seed).integers(0, 2**32, (n_hashes, 2), np.uint32),
    ):
        np.bitwise_xor(shingle_hashes, xor_mask, out=permuted)
        permuted *= multiplier | 1
        row[has_words] = np.minimum.reduceat(permuted, starts)
    return (minhashes ^ (minhashes >> 16)).T.astype(MINHASH_TYPE), has_words


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle id, text index) pairs as two arrays.

    Shingle ids come from dictionary encoding rather than hashing, so they cannot collide.
    """
    words, offsets = split_lowercase_words(texts)
    columns, offsets = _shingle_columns(
        words.indices.to_numpy().astype(np.int64) + 1, offsets, shingle_size
    )
    shingle_ids = next(columns)
    for column in columns:
        prefix_keys = pa.array(shingle_ids * (len(words.dictionary) + 1) + column)
        shingle_ids = (
            prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    pairs = np.sort(shingle_ids * len(texts) + offsets_to_segment_ids(offsets))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(texts))


def exact_jaccard(
    texts: pa.Array,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    shingle_size: int,
) -> np.ndarray:
    """Return the Jaccard similarity of each pair of texts given by ``left_indices`` and ``right_indices``.

    Intersection sizes are computed from products of the incidence matrix of texts by shared shingles.
    """
    shingle_ids, text_ids = _build_shingle_sets(texts, shingle_size)
    set_sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    text_ids = text_ids[shared_mask]

    is_left, is_right = (
        np.bincount(indices, minlength=len(texts)) > 0
        for indices in (left_indices, right_indices)
    )
    overlaps = np.zeros((is_left.sum(), is_right.sum()), np.int32)
    for batch_start in range(0, is_shared.sum(), SHINGLE_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(
                shingle_ids, [batch_start, batch_start + SHINGLE_BATCH_SIZE]
            )
        )
        incidence = np.zeros((len(texts), SHINGLE_BATCH_SIZE), np.float32)
        incidence[text_ids[batch_slice], shingle_ids[batch_slice] - batch_start] = 1
        overlaps += (incidence[is_left] @ incidence[is_right].T).astype(np.int32)
    intersection_sizes = overlaps[
        (np.cumsum(is_left) - 1)[left_indices], (np.cumsum(is_right) - 1)[right_indices]
    ]
    return intersection_sizes / (
        set_sizes[left_indices] + set_sizes[right_indices] - intersection_sizes
    )
