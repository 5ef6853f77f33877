"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from stationcast.llm.common.words import hash_ngrams, hash_words

# CDF of the Poisson distribution with mean 1, scaled to 32 bits.
_POISSON_CDF = np.array(
    [
        int(prob * 2**32)
        for prob in accumulate(1 / math.e / math.factorial(n) for n in range(12))
    ]
)

# A dart's rank is fixed-point: the cell index, followed by this many bits for its position within the cell.
_FRACTION_BITS = np.uint64(44)
_NO_DART = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class WeightedSets:
    """The distinct shingle hashes of each text and their weights."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_words: int) -> WeightedSets:
        """Build sets of lowercased word shingles, weighted by 1 + ln(count) so that repeated phrases do not dominate.

        A text with fewer than `shingle_words` words, including an empty one, is padded to a single shingle.
        """
        hashes, offsets = hash_words(pc.utf8_lower(texts))
        padded_offsets = lengths_to_offsets(np.maximum(np.diff(offsets), shingle_words))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], np.diff(offsets))] = hashes
        shingles, offsets = hash_ngrams(padded_hashes, padded_offsets, shingle_words)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        runs = run_offsets(shingles, offsets_to_row_indices(offsets))
        return cls(
            mix64(shingles[runs[:-1]]),
            1 + np.log(np.diff(runs)),
            np.searchsorted(runs, offsets),
        )

    def totals(self) -> np.ndarray:
        return row_sums(self.weights, self.offsets, np.float64)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per set. Sets with the same elements and weights have the same digest."""
        weighted_hashes = mix64(
            self.elements + self.weights.astype(np.float32).view(np.uint32)
        )
        return np.column_stack(
            [
                row_sums(half, self.offsets, np.uint64)
                for half in (weighted_hashes, mix64(weighted_hashes))
            ]
        )


def dart_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of `size` 16-bit values for each set.

    Two signatures match at each coordinate with probability equal to the sets' weighted Jaccard similarity.

    Each element has a (weight, rank) plane in which hashing generates one random point (dart) per unit area on
    average. A dart hits a set if it lies below that element's weight. Each dart maps to one signature coordinate,
    which keeps the lowest-ranked hit. About `size * (ln(size) + 2)` darts fill all coordinates, so only the lowest
    ranks are searched, and the cost is that number plus the set size rather than their product.
    """
    # Each plane is divided into unit cells. A strip is the row of cells at one integer weight level.
    strip_counts = np.ceil(sets.weights).astype(np.int64)
    element_idx = offsets_to_row_indices(lengths_to_offsets(strip_counts))
    level = concat_ranges(0, strip_counts)
    strip_hashes = mix64(sets.elements[element_idx] + level.astype(np.uint64))
    residual_weights = sets.weights[element_idx] - level
    set_idx = offsets_to_row_indices(sets.offsets)[element_idx]

    min_ranks = np.full((len(sets.offsets) - 1, size), _NO_DART, np.uint64)
    cells_per_pass = np.ceil(size * (math.log(size) + 2) / sets.totals()).astype(
        np.int64
    )
    cells_searched = np.zeros_like(cells_per_pass)
    while len(strip_hashes):
        strip_idx = offsets_to_row_indices(lengths_to_offsets(cells_per_pass[set_idx]))
        cell_idx = concat_ranges(
            cells_searched[set_idx], cells_per_pass[set_idx]
        ).astype(np.uint64)
        seeds = mix64(strip_hashes[strip_idx] + cell_idx * GOLDEN_GAMMA)
        uniform_draws = (seeds >> np.uint64(32)).astype(np.int64)
        for cdf_threshold in _POISSON_CDF:
            active = np.flatnonzero(uniform_draws >= cdf_threshold)
            strip_idx = strip_idx[active]
            cell_idx = cell_idx[active]
            uniform_draws = uniform_draws[active]
            seeds = mix64(seeds[active])
            random_bits = (seeds * GOLDEN_GAMMA).view(np.uint32).reshape(-1, 2)
            is_hit = random_bits[:, 0] < residual_weights[strip_idx] * 2**32
            coordinate = random_bits[:, 1].astype(np.int64) * size >> 32
            rank = cell_idx << _FRACTION_BITS | seeds >> np.uint64(64) - _FRACTION_BITS
            np.minimum.at(
                min_ranks.reshape(-1),
                set_idx[strip_idx] * size + coordinate,
                np.where(is_hit, rank, _NO_DART),
            )
        is_incomplete = (min_ranks == _NO_DART).any(axis=1)[set_idx]
        strip_hashes = strip_hashes[is_incomplete]
        residual_weights = residual_weights[is_incomplete]
        set_idx = set_idx[is_incomplete]
        cells_searched = cells_searched + cells_per_pass
    return mix64(min_ranks).astype("<u2")
