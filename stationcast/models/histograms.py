"""NumPy routines for `binned`: aggregating rows into cells, building histograms and finding splits.

A cell aggregates all rows that fall in the same bin of every feature, and holds their count and target sum.
Histograms pack the two into one complex number, sum + count * i, so that a single addition updates both.

This module is shipped to executors with the tasks that use it, so it imports nothing from the library.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np

# The bin indices (one array row per feature), row counts and target sums of a set of cells.
Cells = tuple[np.ndarray, np.ndarray, np.ndarray]
# A block ID and its cells. The ID seeds the block's sampling.
Block = tuple[int, Cells]

# A tree is an array of nodes. Bins up to and including `cut` go to node `left`, and the rest to node `left + 1`.
# A leaf points to itself.
NODE = np.dtype(
    [
        ("feature", "i8"),
        ("cut", "u1"),
        ("left", "i8"),
        ("gain", "f8"),
        ("rows", "f8"),
        ("sum", "f8"),
    ]
)
_NO_CUT = 255

_MAX_JOINT_BINS = 1 << 15


def init_worker() -> None:
    """Tune a Python worker for running hundreds of short tasks. Only the first call has an effect."""
    if not gc.get_freeze_count():
        # Spark runs garbage collection after every task. Scanning all imported modules takes longer than the task.
        gc.collect()
        gc.freeze()
        # Once it has freed an array this large, the allocator reuses the memory of smaller ones.
        np.empty(24 << 20, np.uint8)


def compute_bin_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, or only those at quantiles if the values outnumber `bins`."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, bins) * len(values) / bins
    )
    return np.unique(midpoints.take(quantile_indices, mode="clip"))


def assign_bins(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Count the thresholds below each value. Small integers use a lookup table, which is faster than binary search."""
    max_abs = np.abs(values).max(initial=0)
    if max_abs < len(values) / 4 and np.array_equal(
        int_values := values.astype(int), values
    ):
        return (
            np.searchsorted(thresholds, np.arange(-max_abs, max_abs + 1))
            .astype(np.uint8)
            .take(int_values + int(max_abs))
        )
    return np.searchsorted(thresholds, values).astype(np.uint8)


def merge_cells(batches: Iterable[Cells], by_target: bool) -> Cells:
    """Group cells by their bins, and by target if `by_target`. The output order depends only on these keys."""
    bins, counts, sums = (np.concatenate(arrays, axis=-1) for arrays in zip(*batches))
    keys = [sums / counts, *bins] if by_target else [*bins]
    order = np.lexsort(keys)
    group_starts = np.flatnonzero(
        np.append(True, np.any([np.diff(key[order]) != 0 for key in keys], axis=0))
    )
    counts = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
    count_dtype = np.min_scalar_type(-counts.max() - 1)
    return (
        bins.take(order[group_starts], axis=1),
        counts.astype(count_dtype),
        np.add.reduceat(sums[order], group_starts),
    )


def partition_cells(cells: Cells, block_count: int) -> Iterator[Block]:
    """Hash-partition cells into blocks by their bins."""
    hashes = np.zeros(cells[0].shape[1], np.uint64)
    for feature_bins in cells[0]:
        hashes = (hashes + feature_bins) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    block_ids = hashes % block_count
    order = np.argsort(block_ids)
    for cell_indices in np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1):
        yield int(block_ids[cell_indices[0]]), tuple(
            array.take(cell_indices, axis=-1) for array in cells
        )


def draw_sample_counts(
    block_id: int,
    counts: np.ndarray,
    tree_number: int,
    seed: int,
    rate: float,
    bootstrap: bool,
) -> np.ndarray:
    """Return how many rows of each cell are in a tree's sample. Rows are sampled independently."""
    if rate == 1 and not bootstrap:
        return counts
    rng = np.random.default_rng([seed % 2**64, tree_number, block_id])
    if bootstrap:
        return rng.poisson(counts * rate)
    random_ints = rng.bit_generator.random_raw(len(counts) // 2 + 1).view(np.uint32)[
        : len(counts)
    ]
    sample_counts = (random_ints < int(rate * 2**32)).astype(counts.dtype)
    multi_row_indices = np.flatnonzero(counts > 1)
    sample_counts[multi_row_indices] = rng.binomial(counts[multi_row_indices], rate)
    return sample_counts


def drawn(
    block: Block, tree_number: int, seed: int, rate: float, bootstrap: bool
) -> np.ndarray:
    """Return each cell's histogram contribution for a tree's sample. All targets within a cell must be equal."""
    block_id, (_, counts, sums) = block
    sample_counts = draw_sample_counts(
        block_id, counts, tree_number, seed, rate, bootstrap
    )
    values = np.empty(len(counts), complex)
    values.real, values.imag = sums / counts * sample_counts, sample_counts
    return values


def descended(tree: np.ndarray, bins: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return each cell's node one level below `nodes`."""
    split_feature_bins = bins.take(
        tree["feature"][nodes] * len(nodes) + np.arange(len(nodes))
    )
    return tree["left"][nodes] + (split_feature_bins > tree["cut"][nodes])


def is_small_tree(tree: np.ndarray) -> bool:
    """Return whether the outcomes of all splits fit in a one-byte bitmask."""
    return len(tree) // 2 <= 8


def make_leaf_lookup(
    tree: np.ndarray, node_values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps the bins of cells to the `node_values` of their leaves."""

    def traverse(bins: np.ndarray) -> np.ndarray:
        nodes = np.zeros(bins.shape[1], int)
        while not np.array_equal(nodes, next_nodes := descended(tree, bins, nodes)):
            nodes = next_nodes
        return node_values[nodes]

    if not is_small_tree(tree):
        return traverse

    # Evaluating every split on whole columns is several times faster than traversing the tree for each cell.
    split_nodes = np.flatnonzero(tree["cut"] != _NO_CUT)
    leaves = np.zeros(256, int)
    for bit, node in enumerate(split_nodes):
        leaves = np.where(
            leaves == node, tree["left"][node] + (np.arange(256) >> bit & 1), leaves
        )
    lookup_table = node_values[leaves]
    conditions = tree[["feature", "cut"]][split_nodes[::-1]].tolist()

    def look_up(bins: np.ndarray) -> np.ndarray:
        bitmasks = np.zeros(bins.shape[1], np.uint8)
        for feature, cut in conditions:
            bitmasks += bitmasks + (bins[feature] > cut).view(np.uint8)
        return lookup_table.take(bitmasks, mode="wrap")

    return look_up


def get_leaf_slots(tree: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return each node's index in `leaves`, or -1 if it is absent."""
    slots = np.full(len(tree), -1, np.int32)
    slots[leaves] = np.arange(len(leaves))
    return slots


def build_histograms(
    samples: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Build histograms indexed by feature, slot and bin from the bins, sampled values and slots of cells."""
    feature_count, slot_count, num_bins = shape
    # If their joint histogram is small enough, pair up features so that one addition covers both.
    paired_count = (
        feature_count // 2 * 2 if slot_count * num_bins**2 <= _MAX_JOINT_BINS else 0
    )
    joint_histograms = np.zeros(
        (paired_count // 2, slot_count, num_bins, num_bins), complex
    )
    histograms = np.zeros(shape, complex)
    for bins, values, slots in samples:
        if not (has_slot := slots >= 0).all():
            cell_indices = np.flatnonzero(has_slot)
            bins = bins.take(cell_indices, axis=1)
            values = values.take(cell_indices)
            slots = slots.take(cell_indices)
        offsets = slots.astype(np.uint16 if paired_count else int) * num_bins
        for histogram, first_bins, second_bins in zip(
            joint_histograms, bins[::2], bins[1::2]
        ):
            np.add.at(
                histogram.ravel(),
                ((offsets + first_bins) * num_bins + second_bins).astype(int),
                values,
            )
        for histogram, feature_bins in zip(
            histograms[paired_count:], bins[paired_count:]
        ):
            np.add.at(histogram.ravel(), (offsets + feature_bins).astype(int), values)
    histograms[0:paired_count:2], histograms[1:paired_count:2] = joint_histograms.sum(
        axis=3
    ), joint_histograms.sum(axis=2)
    return histograms


def grown(
    histograms_of: Callable[[np.ndarray, np.ndarray], np.ndarray],
    max_depth: int,
    min_leaf: int,
) -> np.ndarray:
    """Grow a least-squares regression tree, calling `histograms_of(tree, leaves)` once per level."""
    tree = _make_leaf_nodes(0, np.zeros(1, complex))
    level_nodes = np.zeros(1, int)
    histograms = histograms_of(tree, level_nodes)
    tree = _make_leaf_nodes(0, histograms[0].sum(axis=1))
    for depth in range(1, max_depth + 1):
        feature, cut, gain, child_totals = _find_best_splits(histograms, min_leaf)
        has_gain = gain > 0
        parents = level_nodes[has_gain]
        child_totals = child_totals[has_gain]
        left_children = len(tree) + 2 * np.arange(len(parents))
        for name, values in {
            "feature": feature[has_gain],
            "cut": cut[has_gain],
            "left": left_children,
        }.items():
            tree[name][parents] = values
        tree["gain"][parents] = gain[has_gain]
        tree = np.concatenate([tree, _make_leaf_nodes(len(tree), child_totals.ravel())])
        if depth == max_depth or not len(parents):
            break
        # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
        right_is_smaller = child_totals[:, 1].imag < child_totals[:, 0].imag
        level_nodes = np.concatenate(
            [left_children + right_is_smaller, left_children + ~right_is_smaller]
        )
        smaller_histograms = histograms_of(tree, level_nodes[: len(parents)])
        histograms = np.concatenate(
            [smaller_histograms, histograms[:, has_gain] - smaller_histograms], axis=1
        )
    return tree


def compute_node_means(tree: np.ndarray) -> np.ndarray:
    return tree["sum"] / np.maximum(tree["rows"], 1)


def _make_leaf_nodes(start_index: int, totals: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(totals), NODE)
    nodes["cut"], nodes["left"] = _NO_CUT, start_index + np.arange(len(totals))
    nodes["sum"], nodes["rows"] = totals.real, totals.imag
    return nodes


def _find_best_splits(histograms: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
    """Return the feature, cut, gain and child totals of the split with the largest variance reduction for each slot."""
    left = histograms.cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diffs = left.real / left.imag - right.real / right.imag
        gains = mean_diffs**2 * left.imag * right.imag / left.imag[:, :, -1:] ** 2
    gains[np.minimum(left.imag, right.imag) < min_leaf] = 0
    slots = np.arange(histograms.shape[1])
    feature = gains.max(axis=2).argmax(axis=0)
    cut = gains[feature, slots].argmax(axis=1)
    best_index = feature, slots, cut
    return (
        feature,
        cut,
        gains[best_index],
        np.stack([left[best_index], right[best_index]], axis=1),
    )
