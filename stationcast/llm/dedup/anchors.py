"""Content-defined anchors for grouping identical text windows regardless of their position.

A window's anchor is the minimum hash of its k-grams (winnowing: Schleimer et al., 2003). Identical windows have the
same anchor, and adjacent windows usually share one, so a text reduces to a small number of same-anchor runs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from stationcast.llm.common.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    is_duplicated,
    mix64,
    is_run_start,
)

# Maximum number of windows per run, so that periodic text does not produce one huge run.
MAX_RUN_LENGTH = 1024


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Group all `length`-byte windows that lie within one text into runs that share an anchor.

    Returns each run's anchor, start offset and window count, and whether the anchor's k-gram is repeated in
    `data`, which is a necessary condition for the run itself to contain duplicate windows.
    """
    if len(data) < length:
        return (
            np.zeros(0, np.uint64),
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, bool),
        )
    kgram_size = max(length * 2 // 5, 1)
    chunks = (
        sliding_uint64(data)[: len(data) - 7].copy()
        if kgram_size >= 8
        else data.astype(np.uint64)
    )
    hashes = (
        _widen_windows(chunks, 8 if kgram_size >= 8 else 1, kgram_size, _combine_hashes)
        * GOLDEN_GAMMA
    )
    kgrams_per_window = length - kgram_size + 1
    min_hashes = _widen_windows(hashes, 1, kgrams_per_window, np.minimum)

    is_boundary = np.append(is_run_start(min_hashes), np.ones(length, bool))
    is_boundary[::MAX_RUN_LENGTH] = is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - length + 1, offsets[:-1])
    ] = True
    bounds = np.flatnonzero(is_boundary)
    is_within_text = (
        bounds[:-1] + length <= offsets[np.searchsorted(offsets, bounds[:-1], "right")]
    )
    starts = bounds[:-1][is_within_text]
    counts = np.diff(bounds)[is_within_text]

    # A k-gram is an anchor if and only if its hash equals the largest minimum among the windows that contain it.
    anchor_hashes = hashes[
        hashes
        == _widen_windows(
            np.pad(min_hashes, kgrams_per_window - 1), 1, kgrams_per_window, np.maximum
        )
    ]
    return (
        mix64(min_hashes[starts]),
        starts,
        counts,
        np.isin(min_hashes[starts], anchor_hashes[is_duplicated(anchor_hashes)]),
    )


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash each window in full. Used for the few windows whose anchor is too frequent to distinguish them."""
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(length):
        hashes = _combine_hashes(hashes, data[starts + step])
    return mix64(hashes)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = first * GOLDEN_GAMMA
    combined ^= combined >> np.uint64(29)
    combined += second
    return combined
