"""Exact top-k search by dot product over sparse vectors, with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stationcast.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)

BLOCK_SIZE = 64

# Round similarities to this many decimals so that ties do not depend on floating-point summation order.
_COSINE_DECIMALS = 12


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR layout, with ascending `terms` within each row and positive `weights`."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = np.diff(self.offsets)[rows]
        entry_indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.terms[entry_indices],
            self.weights[entry_indices],
            lengths_to_offsets(lengths),
        )


class BlockMaxIndex:
    """Inverted index that splits examples into blocks, and each posting list into one segment per block with the term.

    Each segment stores its maximum weight. The maxima for a query's terms give an upper bound on any similarity in a
    block, so a search scores blocks in descending order of bound and stops once none can improve the results.
    """

    def __init__(
        self, examples: SparseRows, vocab_size: int, block_size: int = BLOCK_SIZE
    ) -> None:
        term_order = np.argsort(examples.terms, kind="stable")
        block_ids, self._slots = np.divmod(
            offsets_to_row_indices(examples.offsets)[term_order], block_size
        )
        terms = examples.terms[term_order]
        self._weights = examples.weights[term_order]
        self._postings = run_offsets(terms, block_ids)
        self._block, self._greatest = block_ids[
            self._postings[:-1]
        ], np.maximum.reduceat(self._weights, self._postings[:-1])
        self._segments = np.searchsorted(
            terms[self._postings[:-1]], np.arange(vocab_size + 1)
        )
        self._block_size = block_size
        self._blocks = len(examples) // block_size + 1

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and similarities of the top `k` examples per query, breaking ties by lowest index.

        If fewer than `k` examples share a term with the query, results are padded with index -1 and similarity 0.
        """
        segments_per_term = np.diff(self._segments)[queries.terms]
        segment_ids = concat_ranges(self._segments[queries.terms], segments_per_term)
        query_ids = np.repeat(
            offsets_to_row_indices(queries.offsets), segments_per_term
        )
        query_weights = np.repeat(queries.weights, segments_per_term)
        cells = query_ids * self._blocks + self._block[segment_ids]
        upper_bounds = self._sums(
            cells,
            query_weights * self._greatest[segment_ids],
            len(queries),
            self._blocks,
        )
        cell_order = np.argsort(cells, kind="stable")
        cell_offsets = lengths_to_offsets(
            np.bincount(cells, minlength=upper_bounds.size)
        )

        neighbour_ids = np.full((len(queries), k), -1)
        similarities = np.zeros((len(queries), k))
        active = np.arange(len(queries))
        while len(active):
            block_ids = upper_bounds[active].argmax(axis=1)
            can_improve = upper_bounds[active, block_ids] >= np.maximum(
                similarities[active, -1], 10.0**-_COSINE_DECIMALS
            )
            active = active[can_improve]
            block_ids = block_ids[can_improve]
            upper_bounds[active, block_ids] = 0
            active_cells = active * self._blocks + block_ids
            segments_per_query = (
                cell_offsets[active_cells + 1] - cell_offsets[active_cells]
            )
            entries = cell_order[
                concat_ranges(cell_offsets[active_cells], segments_per_query)
            ]
            scores = self._score(
                offsets_to_row_indices(lengths_to_offsets(segments_per_query)),
                segment_ids[entries],
                query_weights[entries],
                len(active),
            )
            candidate_ids = block_ids[:, None] * self._block_size + np.arange(
                self._block_size
            )
            scores, candidate_ids = np.hstack(
                [similarities[active], scores]
            ), np.hstack([neighbour_ids[active], candidate_ids])
            top_k = np.lexsort((candidate_ids, -scores))[:, :k]
            similarities[active], neighbour_ids[active] = (
                np.take_along_axis(values, top_k, 1)
                for values in (scores, candidate_ids)
            )
        return neighbour_ids, similarities

    def _score(
        self,
        query_ids: np.ndarray,
        segment_ids: np.ndarray,
        query_weights: np.ndarray,
        n_queries: int,
    ) -> np.ndarray:
        """Compute each query's similarity to every example in one block, from its terms' segments in that block."""
        lengths = self._postings[segment_ids + 1] - self._postings[segment_ids]
        postings = concat_ranges(self._postings[segment_ids], lengths)
        cells = np.repeat(query_ids * self._block_size, lengths) + self._slots[postings]
        return self._sums(
            cells,
            np.repeat(query_weights, lengths) * self._weights[postings],
            n_queries,
            self._block_size,
        )

    @staticmethod
    def _sums(
        cells: np.ndarray, products: np.ndarray, n_rows: int, n_cols: int
    ) -> np.ndarray:
        return (
            np.bincount(cells, products, n_rows * n_cols)
            .round(_COSINE_DECIMALS)
            .reshape(n_rows, n_cols)
        )
