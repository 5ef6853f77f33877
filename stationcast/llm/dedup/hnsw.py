"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over one shard of unit vectors.

Queries traverse the graph in lockstep and nodes are inserted in small batches, so each step is a few vectorized
operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stationcast.llm.common.arrays import concat_ranges, run_offsets

# Beam width in the upper layers, insert batch size, and query batch size.
_UPPER_BEAM, _INSERTED, _WALKERS = 4, 256, 256

# A beam entry is packed into one integer that sorts by distance: the float32 bits of 2 - cosine, the node id, and
# a low bit that is set once the node has been expanded. An empty entry counts as expanded.
_EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswIndex:
    """An HNSW graph in which `layers[level][node]` is the node's adjacency list, padded with -1.

    Each layer holds a prefix of the nodes in the layer below, so the vectors must be in random order. The first half
    of an adjacency list holds the forward edges selected at insertion, and the second half the nearest reverse edges.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswIndex:
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        index = cls(
            vectors.astype(np.float32),
            [np.full((size, 2 * degree), -1, np.int32) for size in layer_sizes],
        )
        reverse_cosines = [
            np.full((size, degree), -np.inf, np.float32) for size in layer_sizes
        ]
        start = 0
        while start < len(vectors):
            stop = min(start + min(max(start // 2, degree), _INSERTED), len(vectors))
            index._insert(np.arange(start, stop), beam_width, reverse_cosines)
            start = stop
        return index

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's `beam_width` approximate nearest nodes, nearest first, and float32 cosines."""
        beams = [np.zeros((0, beam_width), np.int64)]
        for start in range(0, len(queries), _WALKERS):
            query_batch = queries[start : start + _WALKERS].astype(np.float32)
            entry_points = np.zeros((len(query_batch), 1), np.int64)
            for level in range(len(self.layers) - 1, 0, -1):
                entry_points, _ = _unpack_beam_entries(
                    self._walk(query_batch, entry_points, level, _UPPER_BEAM)
                )
            beams.append(self._walk(query_batch, entry_points, 0, beam_width))
        return _unpack_beam_entries(np.concatenate(beams))

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> np.ndarray:
        """Run a beam search in one layer, expanding each query's nearest unexpanded node until none remain."""
        adjacency = self.layers[level]
        # Each query has one visited flag per node, preceded by an always-set sentinel for the -1 padding.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, 0] = True
        visited, row_offsets = (
            visited.reshape(-1),
            np.arange(len(queries))[:, None] * (len(adjacency) + 1) + 1,
        )
        results = np.full((len(queries), beam_width), _EMPTY)
        beams, active_idx, nodes = results.copy(), np.arange(len(queries)), entry_points
        while len(active_idx):
            visited_idx = row_offsets + nodes
            candidates = _pack_beam_entries(
                nodes,
                np.einsum("qnd,qd->qn", self.vectors.take(nodes, axis=0), queries),
            )
            candidates[visited[visited_idx]] = _EMPTY
            visited[visited_idx] = True
            beams = np.sort(np.hstack([beams, candidates]), axis=1)[:, :beam_width]
            rows = np.arange(len(beams))
            nearest = (beams & 1).argmin(axis=1)
            entry = beams[rows, nearest]
            beams[rows, nearest] |= 1
            if (done := entry & 1 == 1).any():
                results[active_idx[done]] = beams[done]
                beams, active_idx, queries, row_offsets, entry = (
                    arr[~done]
                    for arr in (beams, active_idx, queries, row_offsets, entry)
                )
            nodes = adjacency[(entry & 0xFFFFFFFF) >> 1]
        return results

    def _insert(
        self, nodes: np.ndarray, beam_width: int, reverse_cosines: list[np.ndarray]
    ) -> None:
        """Connect `nodes` to their nearest neighbours in each of their layers, including others in the same batch."""
        queries = self.vectors[nodes]
        entry_points = np.full((len(nodes), 1), 0 if nodes[0] else -1)
        for level in reversed(range(len(self.layers))):
            layer_nodes = nodes[nodes < len(self.layers[level])]
            beams = self._walk(
                queries,
                entry_points,
                level,
                beam_width if len(layer_nodes) else _UPPER_BEAM,
            )
            entry_points, _ = _unpack_beam_entries(beams[:, :_UPPER_BEAM])
            if len(layer_nodes):
                batch_candidates = _pack_beam_entries(
                    layer_nodes,
                    queries[: len(layer_nodes)] @ queries[: len(layer_nodes)].T,
                )
                np.fill_diagonal(batch_candidates, _EMPTY)
                candidates = np.sort(
                    np.hstack([beams[: len(layer_nodes)], batch_candidates]), axis=1
                )[:, :beam_width]
                self._link(
                    level,
                    layer_nodes,
                    self._diverse(candidates, reverse_cosines[level].shape[1]),
                    reverse_cosines[level],
                )

    def _diverse(self, candidates: np.ndarray, degree: int) -> np.ndarray:
        """Select neighbours, preferring those nearer to the new node than to any already selected, to link clusters."""
        nodes, cosines = _unpack_beam_entries(candidates)
        vectors = self.vectors[nodes]
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > cosines[:, None, :]
        pruned = nodes < 0
        for rank in range(nodes.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :degree], 1
        )

    def _link(
        self,
        level: int,
        new_nodes: np.ndarray,
        selected: np.ndarray,
        reverse_cosines: np.ndarray,
    ) -> None:
        """Store the `selected` forward edges of `new_nodes`, and update each target's nearest reverse edges."""
        adjacency, degree, (neighbours, cosines) = (
            self.layers[level],
            reverse_cosines.shape[1],
            _unpack_beam_entries(selected),
        )
        adjacency[new_nodes, :degree] = neighbours
        targets = np.unique(neighbours[neighbours >= 0])
        edge_targets = np.concatenate(
            [np.repeat(targets, degree), neighbours[neighbours >= 0]]
        )
        edge_sources = np.concatenate(
            [
                adjacency[targets, degree:].ravel(),
                np.repeat(new_nodes, (neighbours >= 0).sum(axis=1)),
            ]
        )
        edge_cosines = np.concatenate(
            [reverse_cosines[targets].ravel(), cosines[neighbours >= 0]]
        )
        order = np.argsort(edge_targets << 32 | (2 - edge_cosines).view(np.int32))
        nearest = order[
            concat_ranges(
                run_offsets(edge_targets[order])[:-1], np.full(len(targets), degree)
            )
        ].reshape(-1, degree)
        adjacency[targets, degree:], reverse_cosines[targets] = (
            edge_sources[nearest],
            edge_cosines[nearest],
        )


def _pack_beam_entries(nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    return (2 - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack_beam_entries(beams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode beam entries into node ids and cosines. Empty entries decode to -1 and -inf."""
    is_empty = beams == _EMPTY
    cosines = 2 - (beams >> 32).astype(np.int32).view(np.float32)
    return np.where(is_empty, -1, (beams & 0xFFFFFFFF) >> 1), np.where(
        is_empty, np.float32(-np.inf), cosines
    )
