"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index.

The indexed vectors are split into blocks, and each term's posting list stores its maximum weight
per block. These maxima give an upper bound on a query's score in each block. Blocks are scanned in
descending order of upper bound, and the rest are pruned once none can beat the current k-th best
score (Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reshelve.llm.arrays import (
    SparseRows,
    owners,
    concat_ranges,
    row_sums,
    slice_by_budget,
)

BLOCK_SIZE = 64
# Maximum number of upper bounds and postings to materialise at a time.
WORK_PER_SLICE = 2**20


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and row. A run is the part of a posting list within one block."""

    n_blocks: int
    rows: np.ndarray
    weights: np.ndarray
    run_keys: np.ndarray
    run_bounds: np.ndarray
    run_maxima: np.ndarray

    @classmethod
    def of(cls, vectors: SparseRows) -> BlockMaxIndex:
        """Index vectors with positive weights. Placing similar vectors together tightens bounds."""
        n_blocks = (len(vectors.bounds) - 1) // BLOCK_SIZE + 1
        order = np.argsort(vectors.numbers, kind="stable")
        rows = owners(vectors.bounds)[order]
        weights = vectors.values[order]
        keys = vectors.numbers[order].astype(np.int64) * n_blocks + rows // BLOCK_SIZE
        run_keys, starts = np.unique(keys, return_index=True)
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            n_blocks, rows, weights, run_keys, np.append(starts, len(rows)), maxima
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` row indices and dot products, highest score first.

        Ties are broken by lowest row index. If fewer than `k` rows share a term with the query,
        the result is padded with row -1 and score 0.
        """
        n_queries = len(queries.bounds) - 1
        rows = np.empty((n_queries, k), np.int64)
        scores = np.empty((n_queries, k))
        starts, stops = self._runs_of(queries.numbers)
        costs = (
            self.n_blocks
            + BLOCK_SIZE
            + row_sums(stops - starts + BLOCK_SIZE, queries.bounds)
        )
        for batch in slice_by_budget(costs, WORK_PER_SLICE):
            rows[batch], scores[batch] = self._search(queries.take(np.r_[batch]), k)
        return rows, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        bounds = self._upper_bounds(queries)
        best_rows = np.full((len(bounds), k), -1)
        best_scores = np.zeros((len(bounds), k))
        active = np.arange(len(bounds))
        for blocks in np.argsort(-bounds, axis=1).T:
            upper_bound = bounds[active, blocks[active]]
            active = active[
                (upper_bound > 0) & (upper_bound >= best_scores[active, -1])
            ]
            if not len(active):
                break
            block_rows = blocks[active, None] * BLOCK_SIZE + np.arange(BLOCK_SIZE)
            block_scores = self._scores(queries.take(active), blocks[active])
            rows = np.hstack([best_rows[active], block_rows])
            scores = np.hstack([best_scores[active], block_scores])
            top_k = np.lexsort((rows, -scores))[:, :k]
            best_rows[active] = np.take_along_axis(rows, top_k, 1)
            best_scores[active] = np.take_along_axis(scores, top_k, 1)
        return best_rows, best_scores

    def _runs_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = terms.astype(np.int64) * self.n_blocks
        return self.run_keys.searchsorted(keys), self.run_keys.searchsorted(
            keys + self.n_blocks
        )

    def _upper_bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute the score upper bound for each query and block. Terms are summed in the same
        order as in `_scores`, so floating-point rounding can never put a bound below a score.
        """
        starts, stops = self._runs_of(queries.numbers)
        runs = concat_ranges(starts, stops)
        blocks = self.run_keys[runs] % self.n_blocks
        return _accumulate_scores(
            queries, stops - starts, blocks, self.run_maxima[runs], self.n_blocks
        )

    def _scores(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with every row in its block."""
        keys = (
            queries.numbers.astype(np.int64) * self.n_blocks
            + blocks[owners(queries.bounds)]
        )
        starts, stops = (
            self.run_bounds[self.run_keys.searchsorted(k)] for k in (keys, keys + 1)
        )
        postings = concat_ranges(starts, stops)
        offsets = self.rows[postings] % BLOCK_SIZE
        return _accumulate_scores(
            queries, stops - starts, offsets, self.weights[postings], BLOCK_SIZE
        )


def _accumulate_scores(
    queries: SparseRows,
    counts: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    n_cols: int,
) -> np.ndarray:
    """Sum weight products by query and column. `counts` is the number of weights per query term."""
    n_queries = len(queries.bounds) - 1
    flat_indices = np.repeat(owners(queries.bounds), counts) * n_cols + columns
    products = np.repeat(queries.values, counts) * weights
    return np.bincount(flat_indices, products, n_queries * n_cols).reshape(
        n_queries, n_cols
    )
