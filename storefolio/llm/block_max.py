"""Batched exact top-k dot product search using a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from storefolio.llm.batches import Ragged, concat_ranges

BLOCK_ROWS = 64
QUERIES_PER_BATCH = 128


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR layout: ascending term ids in ``terms``, with corresponding positive ``weights``."""

    terms: Ragged
    weights: np.ndarray

    def slice(self, start: int, stop: int) -> "SparseRows":
        """Return the vectors in the range ``[start, stop)``."""
        terms = self.terms.slice(start, stop)
        offset = self.terms.offsets[start]
        return SparseRows(terms, self.weights[offset : offset + len(terms.values)])


class BlockMaxIndex:
    """Inverted index that splits posting lists into one segment per row block and stores each segment's max weight."""

    def __init__(self, rows: SparseRows, n_terms: int):
        order = np.argsort(rows.terms.values, kind="stable")
        self.n_blocks = len(rows.terms) // BLOCK_ROWS + 1
        blocks, self.slots = np.divmod(rows.terms.owners()[order], BLOCK_ROWS)
        self.weights = rows.weights[order]
        keys = rows.terms.values[order].astype(np.int64) * self.n_blocks + blocks
        keys, self.starts, self.lengths = np.unique(
            keys, return_index=True, return_counts=True
        )
        self.blocks, self.maxima = keys % self.n_blocks, np.maximum.reduceat(
            self.weights, self.starts
        )
        self.first_segments = np.searchsorted(
            keys, np.arange(n_terms + 1) * self.n_blocks
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scores, padded with -1 and 0. Ties go to the lower row index."""
        top_rows = np.full((len(queries.terms), k), -1)
        top_scores = np.zeros((len(queries.terms), k))
        for start in range(0, len(top_rows), QUERIES_PER_BATCH):
            stop = start + QUERIES_PER_BATCH
            self._search(
                queries.slice(start, stop), top_rows[start:stop], top_scores[start:stop]
            )
        return top_rows, top_scores

    def _search(
        self, queries: SparseRows, top_rows: np.ndarray, top_scores: np.ndarray
    ) -> None:
        """Score each query's blocks by descending upper bound, pruning those that cannot reach its k-th best score."""
        terms = queries.terms.values
        counts = self.first_segments[terms + 1] - self.first_segments[terms]
        segments = concat_ranges(self.first_segments[terms], counts)
        query_weights = np.repeat(queries.weights, counts)
        query_block_keys = (
            np.repeat(queries.terms.owners(), counts) * self.n_blocks
            + self.blocks[segments]
        )
        upper_bounds = np.bincount(
            query_block_keys,
            query_weights * self.maxima[segments],
            len(top_rows) * self.n_blocks,
        ).reshape(len(top_rows), -1)
        blocks_per_round = 1
        while upper_bounds.any():
            is_selected = np.zeros(upper_bounds.shape, bool)
            np.put_along_axis(
                is_selected,
                np.argpartition(-upper_bounds, blocks_per_round - 1, axis=1)[
                    :, :blocks_per_round
                ],
                True,
                axis=1,
            )
            selected_keys = np.flatnonzero(is_selected & (upper_bounds > 0))
            active_indices = np.flatnonzero(
                np.isin(query_block_keys, selected_keys, kind="table")
            )
            lengths = self.lengths[segments[active_indices]]
            postings = concat_ranges(self.starts[segments[active_indices]], lengths)
            score_indices = (
                np.repeat(
                    np.searchsorted(selected_keys, query_block_keys[active_indices]),
                    lengths,
                )
                * BLOCK_ROWS
                + self.slots[postings]
            )
            scores = np.bincount(
                score_indices,
                np.repeat(query_weights[active_indices], lengths)
                * self.weights[postings],
            )
            score_indices = np.flatnonzero(scores)
            query_ids, block_ids = np.divmod(
                selected_keys[score_indices // BLOCK_ROWS], self.n_blocks
            )
            _update_top_k(
                top_rows,
                top_scores,
                query_ids,
                block_ids * BLOCK_ROWS + score_indices % BLOCK_ROWS,
                scores[score_indices],
            )
            upper_bounds[is_selected | (upper_bounds < top_scores[:, -1:])] = 0
            blocks_per_round = min(4 * blocks_per_round, BLOCK_ROWS, self.n_blocks)


def _update_top_k(
    top_rows: np.ndarray,
    top_scores: np.ndarray,
    query_ids: np.ndarray,
    row_ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    n_queries, k = top_rows.shape
    meets_threshold = scores >= top_scores[query_ids, -1]
    query_ids = np.append(np.arange(n_queries).repeat(k), query_ids[meets_threshold])
    row_ids = np.append(top_rows, row_ids[meets_threshold])
    scores = np.append(top_scores, scores[meets_threshold])
    order = np.lexsort((row_ids, -scores, query_ids))
    top_indices = order[
        np.searchsorted(query_ids[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    top_rows[:], top_scores[:] = row_ids[top_indices], scores[top_indices]
