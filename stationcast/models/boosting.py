"""Per-block state and histogram computation for gradient boosting.

Every tree scans all blocks at least once, so the state is kept compact: a single-row cell stores its bins, four bytes
for its residual and one sampling bit per upcoming tree.

This module is pickled by value and shipped with tasks, so it imports only `histograms` from the library.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np

from stationcast.models.histograms import (
    Block,
    Cells,
    make_leaf_lookup,
    compute_node_means,
    draw_sample_counts,
)

# Row counts per cell: a bitmap of non-empty cells, plus explicit counts for the multi-row cells only.
PackedCounts = tuple[np.ndarray, np.ndarray]
# Block data that is constant across trees: block ID, bins, indices of multi-row cells, row counts, and each cell's
# rounding remainder (its sum minus its row count times its residual; None if all remainders are zero).
StaticBlockData = tuple[int, np.ndarray, np.ndarray, PackedCounts, np.ndarray | None]
# The static data, each cell's mean residual in units of `_GRAIN`, and the samples for the upcoming trees.
BlockState = tuple[StaticBlockData, np.ndarray, list[PackedCounts]]
# A tree and the weight applied to it when updating residuals.
BoostingStep = tuple[np.ndarray, float]
# The splits from the root to a leaf, each as (feature, split bin, whether the path goes right).
Path = tuple[tuple[int, int, bool], ...]

# Residuals are quantized to multiples of this value, so their sums are exact and independent of order.
_GRAIN = 2.0**-22

# Maximum number of bins in a joint histogram, which accumulates a group of features in a single addition.
_MAX_JOINT_BINS = 1 << 14


def started(block: Block) -> BlockState:
    """Return the initial state of a block, with residuals equal to its targets."""
    block_id, (bins, counts, sums) = block
    multi_row_idx = np.flatnonzero(counts > 1).astype(np.min_scalar_type(len(counts)))
    residuals = np.rint(sums / counts / _GRAIN)
    remainders = np.rint(sums / _GRAIN - counts * residuals).astype(counts.dtype)
    return (
        (
            block_id,
            bins,
            multi_row_idx,
            _pack_counts(counts, multi_row_idx),
            remainders if remainders.any() else None,
        ),
        residuals,
        [],
    )


def cells_of(state: BlockState) -> Cells:
    """Return a block's cells with their residual sums."""
    (_, bins, multi_row_idx, packed_counts, _), residuals, _ = state
    counts = _unpack_counts(packed_counts, multi_row_idx, len(residuals))
    return bins, counts, residuals * _GRAIN * counts


def advanced(
    states: Iterable[BlockState],
    steps: Sequence[BoostingStep],
    coming: range,
    seed: int,
    rate: float,
) -> Iterator[BlockState]:
    """Apply `steps` to each block's residuals and draw samples for the tree IDs in `coming`."""
    update_residuals = _make_residual_updater(steps)
    for static_data, residuals, _ in states:
        block_id, bins, multi_row_idx, packed_counts, _ = static_data
        counts, updated = _unpack_counts(
            packed_counts, multi_row_idx, len(residuals)
        ), update_residuals(bins, residuals)
        samples = [
            _pack_counts(
                draw_sample_counts(block_id, counts, tree_id, seed, rate, False),
                multi_row_idx,
            )
            for tree_id in coming
        ]
        yield static_data, (
            updated.astype(np.int32)
            if max(updated.max(), -updated.min()) < 2**31
            else updated
        ), samples


def histograms_of(
    states: Iterable[BlockState],
    tree: np.ndarray,
    leaves: np.ndarray,
    steps: Sequence[BoostingStep],
    widths: Sequence[int],
) -> np.ndarray:
    """Compute histograms by feature, leaf and bin for the next tree. `steps` are those not yet applied to `states`."""
    return histograms_along(states, get_leaf_paths(tree, leaves), steps, widths)


def histograms_along(
    states: Iterable[BlockState],
    paths: Sequence[Path],
    steps: Sequence[BoostingStep],
    widths: Sequence[int],
) -> np.ndarray:
    """Compute histograms like `histograms_of`, but for arbitrary paths. Overlapping paths share per-cell work."""
    update_residuals = _make_residual_updater(steps)
    groups = _group_features(widths)
    joint_hists = [
        np.zeros((len(paths), *(widths[feature] for feature in group)), complex)
        for group in groups
    ]
    for state in states:
        bins, residuals, sample_counts, remainders = _filter_sample_by_paths(
            state, len(steps), paths
        )
        values = np.empty(len(sample_counts), complex)
        values.imag = counts = sample_counts.astype(float)
        np.multiply(update_residuals(bins, residuals), counts, out=values.real)
        if remainders is not None:
            values.real += remainders
        joint_bins = [_compute_joint_bins(bins, group, widths) for group in groups]
        for slot, path in enumerate(paths):
            cell_idx = (
                np.flatnonzero(reached(bins, path) & (sample_counts > 0))
                if path
                else slice(None)
            )
            path_values = values[cell_idx]
            for joint_hist, bin_idx in zip(joint_hists, joint_bins):
                np.add.at(
                    joint_hist[slot].ravel(),
                    (bin_idx.take(cell_idx) if path else bin_idx).astype(int),
                    path_values,
                )

    histograms = np.zeros((len(widths), len(paths), max(widths)), complex)
    for joint_hist, group in zip(joint_hists, groups):
        for feature in group:
            other_axes = tuple(
                axis for axis, other in enumerate(group, start=1) if other != feature
            )
            histograms[feature, :, : widths[feature]] = joint_hist.sum(axis=other_axes)
    histograms.real *= _GRAIN
    return histograms


def get_leaf_paths(tree: np.ndarray, leaves: Iterable[int]) -> list[Path]:
    paths = {0: ()}
    for parent, (feature, split_bin, left) in enumerate(
        tree[["feature", "cut", "left"]].tolist()
    ):
        if left != parent:
            paths[left], paths[left + 1] = (
                (*paths[parent], (feature, split_bin, is_right))
                for is_right in (False, True)
            )
    return [paths[leaf] for leaf in leaves]


def reached(bins: np.ndarray, path: Path) -> np.ndarray:
    """Return a boolean mask of the cells that satisfy every split in `path`, which must not be empty."""
    masks = (
        bins[feature] > split_bin if is_right else bins[feature] <= split_bin
        for feature, split_bin, is_right in path
    )
    return reduce(np.logical_and, masks)


def _pack_counts(counts: np.ndarray, multi_row_idx: np.ndarray) -> PackedCounts:
    return np.packbits(counts > 0), counts.take(multi_row_idx)


def _unpack_counts(
    rows: PackedCounts, multi_row_idx: np.ndarray, cell_count: int
) -> np.ndarray:
    bitmap, multi_row_counts = rows
    counts = np.unpackbits(bitmap, count=cell_count).astype(multi_row_counts.dtype)
    counts[multi_row_idx.astype(int)] = multi_row_counts
    return counts


def _make_residual_updater(
    steps: Sequence[BoostingStep],
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that takes cell bins and residuals and returns the residuals after applying `steps`."""
    predictors, tables_by_feature = [], {}
    for tree, weight in steps:
        predict = make_leaf_lookup(
            tree, np.rint(compute_node_means(tree) * weight / _GRAIN)
        )
        features = np.unique(
            tree["feature"][tree["left"] != np.arange(len(tree))]
        ).tolist()
        if len(features) == 1:
            # Merge all trees that split only on this feature into one lookup table indexed by bin.
            all_bins = np.broadcast_to(
                np.arange(256, dtype=np.uint8), (features[0] + 1, 256)
            )
            tables_by_feature[features[0]] = tables_by_feature.get(
                features[0], 0
            ) + predict(all_bins)
        else:
            predictors.append(predict)

    def update_residuals(bins: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        updated = residuals.astype(float)
        for predict in predictors:
            updated -= predict(bins)
        for feature, table in tables_by_feature.items():
            updated -= table.take(bins[feature], mode="wrap")
        return updated

    return update_residuals


def _group_features(widths: Sequence[int]) -> list[list[int]]:
    """Greedily pack features into groups whose joint histograms have at most `_MAX_JOINT_BINS` bins."""
    groups = []
    for feature in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        for group in groups:
            if (
                math.prod(widths[member] for member in (*group, feature))
                <= _MAX_JOINT_BINS
            ):
                group.append(feature)
                break
        else:
            groups.append([feature])
    return groups


def _compute_joint_bins(
    bins: np.ndarray, group: Sequence[int], widths: Sequence[int]
) -> np.ndarray:
    joint_bins = bins[group[0]].astype(np.uint16)
    for feature in group[1:]:
        joint_bins *= widths[feature]
        joint_bins += bins[feature]
    return joint_bins


def _filter_sample_by_paths(
    state: BlockState, sample_idx: int, paths: Sequence[Path]
) -> Sequence[np.ndarray | None]:
    """Return the bins, residuals, sample counts and remainders of the cells that match any of `paths`."""
    (_, bins, multi_row_idx, _, remainders), residuals, samples = state
    sample_counts = _unpack_counts(samples[sample_idx], multi_row_idx, len(residuals))
    arrays = bins, residuals, sample_counts, remainders
    if not all(paths):
        return arrays
    cell_idx = np.flatnonzero(
        reduce(np.logical_or, (reached(bins, path) for path in paths))
        & (sample_counts > 0)
    )
    return [
        None if array is None else array.take(cell_idx, axis=-1) for array in arrays
    ]
