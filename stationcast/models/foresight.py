"""Speculatively predict the nodes of a boosted tree, so that one pass over the blocks can cover several levels.

The predictions come from a dry run on a single sample block, and only decide which histograms are prefetched. Every
split is chosen from aggregates over all rows, so a misprediction costs an extra pass but never changes the tree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from stationcast.models.boosting import Path, get_leaf_paths, reached
from stationcast.models.histograms import Cells, make_leaf_lookup, compute_node_means

# Histograms indexed by feature and bin, keyed by node path.
HistogramsByPath = dict[Path, np.ndarray]

# Beyond this depth, speculative nodes are too numerous and too rarely correct to be worth aggregating.
SPECULATION_DEPTH = 2


class SpeculativeTreeBuilder:
    """Builds the trees of one fit sequentially, updating the residuals of the sample block's `cells` after each."""

    def __init__(
        self, cells: Cells, num_bins: int, grow_tree: Callable[..., np.ndarray]
    ):
        self.bins, counts, sums = cells
        self.values = sums + 1j * counts
        self.width = num_bins
        self.grow = grow_tree
        self.root = self._histogram(self.values)

    def next_tree(
        self,
        aggregate_histograms: Callable[[Sequence[Path]], np.ndarray],
        tree_weight: float,
    ) -> np.ndarray:
        """Build the next tree from exact histograms. Each `aggregate_histograms` call is one pass for the given paths."""
        exact_histograms: HistogramsByPath = {}

        def get_histograms(tree: np.ndarray, leaves: np.ndarray) -> np.ndarray:
            paths = get_leaf_paths(tree, leaves)
            if paths_to_fetch := [
                path for path in paths if path not in exact_histograms
            ]:
                if len(paths[0]) < SPECULATION_DEPTH:
                    paths_to_fetch += [
                        path
                        for path in self._rehearsed(exact_histograms)
                        if len(path) > len(paths[0])
                    ]
                for path, histogram in zip(
                    paths_to_fetch, aggregate_histograms(paths_to_fetch).swapaxes(0, 1)
                ):
                    _cache_histogram(exact_histograms, path, histogram)
            return np.stack([exact_histograms[path] for path in paths], axis=1)

        tree = self.grow(get_histograms)
        self._follow(tree, tree_weight, exact_histograms)
        return tree

    def _rehearsed(self, exact_histograms: HistogramsByPath) -> list[Path]:
        """Dry-run the tree with estimates for missing histograms and return the extra paths it requests, parents first."""
        estimates = {(): self.root} | exact_histograms
        sample_histograms = {(): self._histogram(self.values)}
        requested_paths = []

        def estimate_histogram(path: Path) -> np.ndarray:
            if len(path) > SPECULATION_DEPTH:
                return np.zeros_like(self.root)
            if path not in estimates:
                requested_paths.append(path)
                if len(path) == SPECULATION_DEPTH:
                    return np.zeros_like(self.root)
                _cache_histogram(
                    sample_histograms, path, self._histogram(self.values, path)
                )
                _cache_histogram(
                    estimates,
                    path,
                    _estimate_child_histogram(
                        estimates[path[:-1]],
                        sample_histograms[path[:-1]],
                        sample_histograms[path],
                        *path[-1],
                    ),
                )
            return estimates[path]

        self.grow(
            lambda tree, leaves: np.stack(
                [estimate_histogram(path) for path in get_leaf_paths(tree, leaves)],
                axis=1,
            )
        )
        return requested_paths

    def _follow(
        self, tree: np.ndarray, tree_weight: float, exact_histograms: HistogramsByPath
    ) -> None:
        """Calibrate the sample to each bin's exact mean residual to remove sampling noise, then apply the boosting step."""
        for path in get_leaf_paths(tree, range(len(tree))):
            if len(path) == SPECULATION_DEPTH and path in exact_histograms:
                cell_indices = np.flatnonzero(reached(self.bins, path))
                values = self.values[cell_indices]
                for bins, exact_hist in zip(
                    self.bins.take(cell_indices, axis=1).astype(int),
                    exact_histograms[path],
                ):
                    np.add.at(sample_hist := np.zeros_like(exact_hist), bins, values)
                    values.real += (
                        values.imag
                        * np.where(
                            exact_hist.imag > 0,
                            _compute_bin_means(exact_hist)
                            - _compute_bin_means(sample_hist),
                            0,
                        )[bins]
                    )
                self.values[cell_indices] = values
        updates = (
            make_leaf_lookup(tree, compute_node_means(tree) * tree_weight)(self.bins)
            * self.values.imag
        )
        self.values.real -= updates
        self.root = exact_histograms[()] - exact_histograms[
            ()
        ].imag * _compute_bin_means(self._histogram(updates + 1j * self.values.imag))

    def _histogram(self, values: np.ndarray, path: Path = ()) -> np.ndarray:
        cell_indices = np.flatnonzero(reached(self.bins, path)) if path else slice(None)
        histogram = np.zeros((len(self.bins), self.width), complex)
        values = values[cell_indices]
        for sums, bins in zip(histogram, self.bins):
            np.add.at(sums, bins[cell_indices].astype(int), values)
        return histogram


def _cache_histogram(
    cache: HistogramsByPath, path: Path, histogram: np.ndarray
) -> None:
    """Cache a node's histogram, along with its sibling's, derived by subtraction from their parent."""
    cache[path] = histogram
    if path:
        feature, cut, is_right = path[-1]
        cache[(*path[:-1], (feature, cut, not is_right))] = cache[path[:-1]] - histogram


def _compute_bin_means(histogram: np.ndarray) -> np.ndarray:
    return histogram.real / np.maximum(histogram.imag, 1)


def _estimate_child_histogram(
    parent: np.ndarray,
    sample_parent: np.ndarray,
    sample_child: np.ndarray,
    feature: int,
    cut: int,
    is_right: bool,
) -> np.ndarray:
    """Estimate a child's histogram, assuming the split divides each bin of `parent` as it does in the sample block."""
    split_feature_hist = parent[feature] * (
        (np.arange(parent.shape[1]) > cut) == is_right
    )
    fractions = (
        sample_child.imag + split_feature_hist.imag.sum() / parent[feature].imag.sum()
    ) / (sample_parent.imag + 1)
    offsets = (
        sample_child.real - sample_child.imag * _compute_bin_means(sample_parent)
    ) / (sample_parent.imag + 1)
    child = parent * fractions + parent.imag * offsets
    # The child's mean is known, so distribute the estimation error over the bins with rows on both sides of the split.
    variances = parent.imag * fractions * (1 - fractions)
    sum_errors = _compute_bin_means(split_feature_hist.sum()) * child.imag.sum(
        axis=1
    ) - child.real.sum(axis=1)
    child += variances * (sum_errors / np.maximum(variances.sum(axis=1), 1))[:, None]
    child[feature] = split_feature_hist
    return child
