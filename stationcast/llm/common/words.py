"""Vectorized 64-bit hashing of words, lines and word n-grams.

Words are delimited by ASCII whitespace. Two distinct strings collide with probability 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stationcast.llm.common.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# The mask at index n keeps the first n bytes of a little-endian uint64.
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of every word in the output of `flatten_bytes`."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span `data[start:end]`. Spans must be non-empty."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        chunks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    chunk_idx = concat_ranges(1, tail_counts)
    chunk_starts = np.repeat(starts[long_spans], tail_counts) + 8 * chunk_idx
    tail_chunks = (
        chunks[chunk_starts]
        & _PREFIX_MASKS[
            np.minimum(np.repeat(ends[long_spans], tail_counts) - chunk_starts, 8)
        ]
    )
    hashes[long_spans] += row_sums(
        mix64(mix64(tail_chunks) + chunk_idx.astype(np.uint64)),
        lengths_to_offsets(tail_counts),
        np.uint64,
    )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, and each text's offsets into those hashes."""
    data, offsets = flatten_bytes(texts)
    starts, ends = find_word_spans(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram that lies within one text, and each text's offsets into those hashes."""
    num_windows = max(len(word_hashes) - n + 1, 0)
    rolling_hashes = word_hashes[:num_windows].copy()
    for step in range(1, n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[step : step + num_windows]
    ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return rolling_hashes[
        concat_ranges(offsets[:-1], ngram_counts)
    ], lengths_to_offsets(ngram_counts)
