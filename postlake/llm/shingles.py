"""Hashed word shingle sets and MinHash signatures for documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postlake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    dictionary_encode_words,
    concat_ranges,
)

# Number of two-byte MinHash values per signature.
SIGNATURE_TOKENS = 128

_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one
    shingle, and a text with no words yields none.
    """
    word_ids, offsets, vocabulary = dictionary_encode_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that a short one still forms a complete shingle.
    padded = np.insert(word_hashes[word_ids], offsets[1:].repeat(shingle_size - 1), 0)
    hashes = padded
    for step in range(1, shingle_size):
        hashes = mix64(hashes[:-1]) + padded[step:]
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = offsets[:-1] + np.arange(len(texts)) * (shingle_size - 1)
    hashes = hashes[concat_ranges(starts, counts)].view(np.int64)

    offsets = lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def signature(shingles: np.ndarray) -> bytes:
    """Return the MinHash signature of a shingle set.

    The probability that two signatures agree at a position is the sets' Jaccard similarity.
    """
    values = shingles.astype(np.uint32)
    min_hashes = np.full(SIGNATURE_TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = np.multiply.outer(
            _MULTIPLIERS, values[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype("<u2").tobytes()
