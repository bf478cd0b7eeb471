"""Exact nearest-neighbour search over sparse vectors with a block-max inverted index (Ding and Suel, 2011).

Examples are reordered so that similar ones are adjacent, then split into blocks. For each term and
block, the index stores the postings and their maximum weight. These maxima give an upper bound on
any score in the block, so a query scans blocks in descending bound order and stops once the bound
falls below its current top-k threshold. The search is vectorised over batches of queries.
"""

from __future__ import annotations

import numpy as np

from caremill.llm.arrays import (
    flag_run_starts,
    find_runs,
    split_by_size,
    expand_segment_indices,
)
from caremill.llm.fitting import SparseRows

# Budget of postings and scores per query batch, which bounds memory use.
_BATCH_WORK = 2_000_000
# Weights are quantised to multiples of this, so dot products, ties and upper bounds are all exact.
_PRECISION = 2.0**-24


def round_weights(weights: np.ndarray) -> np.ndarray:
    """Round weights to the precision used by the index."""
    return np.round(weights / _PRECISION) * _PRECISION


class BlockMaxIndex:
    """Inverted index over examples given as sparse unit vectors with positive weights and ``num_terms`` columns."""

    def __init__(
        self, examples: SparseRows, num_terms: int, block_size: int = 64
    ) -> None:
        by_weight = np.lexsort([-examples.values, examples.rows])
        top_entries = by_weight[flag_run_starts(examples.rows[by_weight])]
        top_entries = top_entries[
            np.lexsort([-examples.values[top_entries], examples.columns[top_entries]])
        ]
        self._block_size = block_size
        self._examples = examples.rows[top_entries]
        self._blocks = max(-(-len(top_entries) // block_size), 1)

        positions = np.zeros(examples.size, np.int64)
        positions[self._examples] = np.arange(len(top_entries))
        order = np.lexsort([positions[examples.rows], examples.columns])
        columns = examples.columns[order]
        blocks, self._seats = np.divmod(positions[examples.rows[order]], block_size)
        self._weights = round_weights(examples.values[order])
        # A cell holds the postings of one (term, block) pair.
        self._cell_starts, self._cell_sizes = find_runs(
            flag_run_starts(columns) | flag_run_starts(blocks)
        )
        self._cell_blocks = blocks[self._cell_starts]
        self._cell_maxima = np.maximum.reduceat(self._weights, self._cell_starts)
        self._term_cells = np.searchsorted(
            columns[self._cell_starts], np.arange(num_terms + 1)
        )
        self._term_sizes = np.bincount(columns, minlength=num_terms)

    def nearest(self, queries: SparseRows, count: int) -> SparseRows:
        """Return each query's top ``count`` examples with positive cosine similarity, nearest first.

        Result columns are example indices and values are similarities. Ties go to the lower index.
        """
        query_ids, offsets = np.unique(queries.rows, return_index=True)
        offsets = np.append(offsets, len(queries.rows))
        costs = (
            queries.row_sums(self._term_sizes[queries.columns])[query_ids].astype(
                np.int64
            )
            + len(self._examples) // 2
        )
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for batch in split_by_size(costs, _BATCH_WORK):
            entries = slice(offsets[batch.start], offsets[batch.stop])
            rows = np.searchsorted(query_ids[batch], queries.rows[entries])
            weights = round_weights(queries.values[entries])
            top_k = self._search(
                SparseRows(
                    batch.stop - batch.start, rows, queries.columns[entries], weights
                ),
                count,
            )
            results.append((query_ids[batch][top_k.rows], top_k.columns, top_k.values))
        return SparseRows(queries.size, *map(np.concatenate, zip(*results)))

    def _search(self, queries: SparseRows, count: int) -> SparseRows:
        entries, cell_offsets = expand_segment_indices(
            np.diff(self._term_cells)[queries.columns]
        )
        cells = self._term_cells[queries.columns[entries]] + cell_offsets
        weights = queries.values[entries]
        # A visit is a (query, block) pair, encoded as a flat row-major index.
        visits = queries.rows[entries] * self._blocks + self._cell_blocks[cells]
        bounds = np.bincount(
            visits, weights * self._cell_maxima[cells], queries.size * self._blocks
        )
        visit_order = (
            np.argsort(-bounds.reshape(queries.size, -1))
            + np.arange(queries.size)[:, None] * self._blocks
        )

        top_k = queries.where(np.zeros(0, np.int64))
        thresholds = np.full(queries.size, _PRECISION**2)
        blocks_checked = 0
        while blocks_checked < self._blocks:
            candidates = visit_order[:, blocks_checked : 4 * blocks_checked + 1]
            blocks_checked = 4 * blocks_checked + 1
            active_visits = candidates[bounds[candidates] >= thresholds[:, None]]
            if not len(active_visits):
                break
            scores = self._score(active_visits, len(bounds), visits, cells, weights)
            query_ids, blocks = np.divmod(active_visits, self._blocks)
            visit_idx, offsets = np.nonzero(scores >= thresholds[query_ids][:, None])
            rows = np.concatenate([top_k.rows, query_ids[visit_idx]])
            examples = np.concatenate(
                [
                    top_k.columns,
                    self._examples[blocks[visit_idx] * self._block_size + offsets],
                ]
            )
            similarities = np.concatenate([top_k.values, scores[visit_idx, offsets]])
            order = np.lexsort([examples, -similarities, rows])
            ranks = expand_segment_indices(np.bincount(rows, minlength=queries.size))[1]
            kth_best = order[ranks == count - 1]
            thresholds[rows[kth_best]] = similarities[kth_best]
            top_k = SparseRows(queries.size, rows, examples, similarities).where(
                order[ranks < count]
            )
        return top_k

    def _score(
        self,
        active_visits: np.ndarray,
        num_visits: int,
        visits: np.ndarray,
        cells: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """For each active (query, block) pair, compute the query's cosine similarity to every example in the block."""
        output_rows = np.full(num_visits, -1)
        output_rows[active_visits] = np.arange(len(active_visits))
        selected = np.flatnonzero(output_rows[visits] >= 0)
        cell_idx, offsets = expand_segment_indices(self._cell_sizes[cells[selected]])
        postings = self._cell_starts[cells[selected]][cell_idx] + offsets
        score_idx = (output_rows[visits[selected]] * self._block_size)[
            cell_idx
        ] + self._seats[postings]
        products = weights[selected][cell_idx] * self._weights[postings]
        return np.bincount(
            score_idx, products, len(active_visits) * self._block_size
        ).reshape(len(active_visits), -1)
