"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized over many groups of suffixes.

Suffixes are bucketed by their first two bytes. Multikey quicksort orders each bucket up to a shallow depth, which
resolves most suffixes. The remaining ties have long common prefixes and are sorted with blind tries.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stationcast.llm.common.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    run_offsets,
)
from stationcast.llm.common.tasks import iter_slices

SHALLOW_DEPTH = 16

# Number of suffixes per vectorized batch, unless a single bucket is larger.
_LOCKSTEP_SIZE = 1 << 15


class SuffixSorter:
    """Sorts suffixes of `data` by their first `length` bytes."""

    def __init__(
        self, data: np.ndarray, length: int, shallow_depth: int = SHALLOW_DEPTH
    ) -> None:
        self._length = length
        self._shallow = min(shallow_depth, length) // 8 * 8
        self._words = sliding_uint64(data, ">")
        self._prefixes = sliding_window_view(
            np.append(data, np.zeros(length, np.uint8)), length
        )

    def sort(
        self, starts: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the argsort of `starts` by group and prefix, and a mask of sorted entries that differ from the previous.

        Every suffix must be at least `length` bytes long, and `group_ids` must be below 2**47.
        """
        first_bytes = self._words[starts] >> 64 - 8 * min(self._length, 2)
        buckets = group_ids.astype(np.int64) << 16 | first_bytes.astype(np.int64)
        order = np.argsort(buckets)
        is_group_start = is_run_start(buckets[order])
        offsets = run_offsets(buckets[order])
        for chunk in iter_slices(np.diff(offsets), _LOCKSTEP_SIZE, _LOCKSTEP_SIZE):
            positions = slice(offsets[chunk.start], offsets[chunk.stop])
            ties = _TieGroups(starts, order[positions], is_group_start[positions])
            for depth in range(0, self._shallow, 8):
                self._quicksort(ties, depth)
            self._descend_blind_tries(ties)
        return order, is_group_start

    def _quicksort(self, ties: _TieGroups, depth: int) -> None:
        """Sort each tie group by the eight bytes at `depth`, using three-way partitioning around a pivot."""
        positions, sizes = ties.unsettled()
        keys = np.zeros(len(ties.order), np.uint64)
        keys[positions] = self._words[ties.suffixes(positions) + depth]
        while len(positions):
            active_keys = keys[positions]
            pivots = np.repeat(
                active_keys[lengths_to_offsets(sizes)[:-1] + sizes // 2], sizes
            )
            sides = (active_keys >= pivots).astype(np.uint8) + (active_keys > pivots)
            needs_split = np.logical_or.reduceat(
                sides != 1, lengths_to_offsets(sizes)[:-1]
            )
            split_idx = np.flatnonzero(np.repeat(needs_split, sizes))
            positions = positions[split_idx]
            permuted_idx = split_idx[
                ties.split(positions, sizes[needs_split], sides[split_idx])
            ]
            keys[positions] = active_keys[permuted_idx]
            positions, sizes = ties.unsettled(positions[sides[permuted_idx] != 1])

    def _descend_blind_tries(self, ties: _TieGroups) -> None:
        """Sort each tie group into the leaf order of a blind trie, built one level at a time.

        Each node skips the longest common prefix (LCP) of its suffixes and branches on the next byte.
        A node whose LCP reaches the end is a leaf of equal suffixes.
        """
        positions, sizes = ties.unsettled()
        while len(positions) and self._shallow < self._length:
            tails = self._prefixes[ties.suffixes(positions), self._shallow :]
            group_starts = lengths_to_offsets(sizes)[:-1]
            mismatches = tails[1:] != tails[:-1]
            lcp = mismatches.argmax(axis=1)
            lcp = np.append(
                0, np.where(mismatches[np.arange(len(lcp)), lcp], lcp, tails.shape[1])
            )
            lcp[group_starts] = tails.shape[1]
            group_lcp = np.minimum.reduceat(lcp, group_starts)
            is_internal = group_lcp < tails.shape[1]
            member_idx = concat_ranges(group_starts[is_internal], sizes[is_internal])
            ties.split(
                positions[member_idx],
                sizes[is_internal],
                tails[
                    member_idx, np.repeat(group_lcp[is_internal], sizes[is_internal])
                ],
            )
            positions, sizes = ties.unsettled(positions[member_idx])


class _TieGroups:
    """A slice of the sort order that is refined in place. `is_group_start` marks where each tie group begins."""

    def __init__(
        self, starts: np.ndarray, order: np.ndarray, is_group_start: np.ndarray
    ) -> None:
        self._starts = starts
        self.order = order
        self._heads = is_group_start

    def suffixes(self, positions: np.ndarray) -> np.ndarray:
        return self._starts[self.order[positions]]

    def unsettled(
        self, positions: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and sizes of the tie groups that have more than one suffix.

        If given, `positions` restricts the groups considered and must cover whole groups.
        """
        positions = np.arange(len(self.order)) if positions is None else positions
        sizes = np.diff(np.flatnonzero(self._heads[positions]), append=len(positions))
        return positions[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]

    def split(
        self, positions: np.ndarray, sizes: np.ndarray, branch_keys: np.ndarray
    ) -> np.ndarray:
        """Split each tie group by a one-byte key per suffix, and return the permutation applied."""
        keys = np.repeat(np.arange(len(sizes)) << 8, sizes) | branch_keys
        permutation = np.argsort(keys, kind="stable")
        self.order[positions], self._heads[positions] = self.order[
            positions[permutation]
        ], is_run_start(keys[permutation])
        return permutation
