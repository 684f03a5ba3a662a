"""Block-max inverted index for exact top-k search over unit vectors without a full scan.

All posting lists are split into blocks at the same vector ids, and each block stores its maximum
weight. The weighted sum of these maxima over the query terms is an upper bound on the block's
scores, so blocks are scored in descending bound order until none can improve the top k (Ding and
Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from downrange.llm.arrays import run_start_mask, concat_ranges, sum_by_key

BLOCK_VECTORS = 128

# Round scores so that equal cosine similarities tie regardless of summation order.
_DECIMALS = 10


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and vector id, grouped into one cell per (term, block) pair.

    Only non-empty cells are stored, so the index size is linear in the number of postings.
    """

    vectors: np.ndarray
    weights: np.ndarray
    first_cells: np.ndarray
    cell_starts: np.ndarray
    cell_blocks: np.ndarray
    cell_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_vectors: int = BLOCK_VECTORS,
    ) -> BlockMaxIndex:
        """Build an index of positive weights. Bounds are tightest if similar vectors have nearby ids."""
        order = np.lexsort((vector_ids, terms))
        vector_ids = vector_ids[order]
        terms = terms[order]
        weights = weights[order]
        blocks = vector_ids // block_vectors
        starts = np.flatnonzero(run_start_mask(terms, blocks))
        return cls(
            vector_ids,
            weights,
            first_cells=np.searchsorted(terms[starts], np.arange(term_count + 1)),
            cell_starts=np.append(starts, len(vector_ids)),
            cell_blocks=blocks[starts],
            cell_maxima=np.maximum.reduceat(weights, starts),
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of up to ``k`` nearest vectors sharing a query term, best first.

        Ties are broken by the smaller vector id. The vector id ``without`` is excluded.
        """
        sizes = self.first_cells[terms + 1] - self.first_cells[terms]
        cells = concat_ranges(self.first_cells[terms], sizes)
        weights = np.repeat(weights, sizes)
        upper_bounds = np.bincount(
            self.cell_blocks[cells], weights * self.cell_maxima[cells]
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 2
        while len(pending):
            vector_ids, dot_products = self._score_blocks(
                cells, weights, pending[:batch_size]
            )
            is_candidate = vector_ids != without
            top_ids = np.concatenate([top_ids, vector_ids[is_candidate]])
            scores = np.concatenate(
                [scores, dot_products[is_candidate].round(_DECIMALS)]
            )
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] + 10.0**-_DECIMALS >= scores[-1]
                ]
        return top_ids, scores

    def _score_blocks(self, cells: np.ndarray, weights: np.ndarray, blocks: np.ndarray):
        in_blocks = np.isin(self.cell_blocks[cells], blocks)
        starts = self.cell_starts[cells[in_blocks]]
        sizes = self.cell_starts[cells[in_blocks] + 1] - starts
        postings = concat_ranges(starts, sizes)
        products = self.weights[postings] * np.repeat(weights[in_blocks], sizes)
        return sum_by_key(self.vectors[postings], products)
