"""Block-max WAND (Ding and Suel, 2011) over one shard, for a batch of queries at a time.

A shard's documents are split into blocks. For each term that is common in the batch, the posting
list tracks its maximum impact per block. In the other lists, each posting is its own block. A
document is a pivot for a query if the block maxima of the query's posting lists sum to at least
the query's threshold, its current k-th best score. Common-term postings are read only for blocks
that contain a pivot, giving an upper bound on the score of each document in them. A document is
scored exactly only if its bound meets the threshold, and its score may then raise the threshold.
Pivot checks are vectorized across queries instead of advancing cursors one step at a time.
"""

from typing import NamedTuple

import numpy as np

from statloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from statloom.llm.query_batch import QueryBatch

BLOCK_DOCS = 128


class TopK:
    """The running top ``k`` documents for each query in a batch. Empty slots have a score of 0."""

    def __init__(self, k: int, initial_thresholds: np.ndarray):
        """Start each threshold at a score ``k`` documents elsewhere are known to reach, or 0."""
        self.scores = np.zeros((len(initial_thresholds), k))
        self.ids = np.zeros((len(initial_thresholds), k), np.int64)
        self.thresholds = np.maximum(initial_thresholds, np.finfo(float).tiny)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the top k with one row of scores per query, breaking ties by the smaller id."""
        k = self.ids.shape[1]
        min_scores = self.thresholds[queries, None]
        if len(ids) > k:
            min_scores = np.maximum(min_scores, np.partition(scores, -k)[:, -k, None])
        loses_tie = (scores == self.scores[queries, -1:]) & (
            ids >= self.ids[queries, -1:]
        )
        is_candidate = (scores >= min_scores) & ~loses_tie
        rows, columns = np.nonzero(is_candidate)
        rows = np.append(np.repeat(np.arange(len(queries)), k), rows)
        scores = np.append(self.scores[queries], scores[is_candidate])
        ids = np.append(self.ids[queries], ids[columns])
        sorted_positions = lengths_to_offsets(np.bincount(rows))[:-1, None] + np.arange(
            k
        )
        top_indices = np.lexsort((ids, -scores, rows))[sorted_positions]
        self.scores[queries], self.ids[queries] = scores[top_indices], ids[top_indices]
        self.thresholds[queries] = np.maximum(
            self.thresholds[queries], self.scores[queries, -1]
        )


class _Postings(NamedTuple):
    """Terms and impacts grouped by document. Document ``i`` spans ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray

    def of(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the posting counts, terms and impacts of the given documents."""
        counts = self.starts[docs + 1] - self.starts[docs]
        indices = concat_ranges(self.starts[docs], counts)
        return counts, self.terms.take(indices), self.impacts.take(indices)


class Shard:
    """Postings for a subset of documents. ``blocks_read`` counts unpruned (query, block) pairs."""

    def __init__(
        self,
        ids: np.ndarray,
        terms: np.ndarray,
        lengths: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ):
        """Build a shard from posting lists concatenated in ``docs`` and ``impacts``.

        ``terms`` must be sorted, and ``lengths`` gives the length of each term's posting list.
        """
        doc_order = np.argsort(docs.astype(np.min_scalar_type(len(ids))), kind="stable")
        self._ids, self._terms = ids, terms
        self._lists = parent_indices(lengths).take(doc_order)
        self._impacts = impacts.take(doc_order)
        self._starts = lengths_to_offsets(np.bincount(docs, minlength=len(ids)))
        self.blocks_read = 0

    def search(self, batch: QueryBatch, top_k: TopK) -> None:
        """Update ``top_k`` with every document that could rank in the top k for any query."""
        term_indices = batch.numbers_of(self._terms).take(self._lists)
        common_postings = self._postings(
            term_indices, (term_indices >= 0) & (term_indices < batch.n_common)
        )
        rare_postings = self._postings(term_indices, term_indices >= batch.n_common)
        # Group documents with few common terms so that their blocks have low maxima.
        doc_order = np.argsort(-np.diff(common_postings.starts), kind="stable")
        block_starts = range(0, len(doc_order), BLOCK_DOCS)
        block_maxima = np.zeros((len(block_starts), batch.n_common))
        row_offsets = np.repeat(
            np.argsort(doc_order) // BLOCK_DOCS * batch.n_common,
            np.diff(common_postings.starts),
        )
        np.maximum.at(
            block_maxima.ravel(),
            row_offsets + common_postings.terms,
            common_postings.impacts,
        )
        block_bounds = batch.common_sums(
            np.arange(len(top_k.ids)), _upper_bounds(block_maxima.T)
        ).T

        for block in np.argsort(-block_bounds.sum(axis=1)):
            docs = doc_order[block_starts[block] :][:BLOCK_DOCS]
            rare_sums, max_rare_scores = [], np.zeros(len(top_k.ids))
            for query_scores in batch.listed_sums(*rare_postings.of(docs)):
                np.maximum(max_rare_scores, query_scores, out=max_rare_scores)
                rare_sums.append(query_scores)
            active_queries = np.flatnonzero(
                max_rare_scores + block_bounds[block] >= top_k.thresholds
            )
            self.blocks_read += len(active_queries)

            counts, terms, impacts = common_postings.of(docs)
            impact_matrix = np.zeros((batch.n_common, len(docs)))
            impact_matrix[terms, parent_indices(counts)] = impacts
            doc_bounds = batch.common_sums(active_queries, _upper_bounds(impact_matrix))
            may_qualify = (
                max_rare_scores[active_queries] + doc_bounds.max(axis=1)
                >= top_k.thresholds[active_queries]
            )
            active_queries = active_queries[may_qualify]
            rare_scores = np.array(
                [query_scores.take(active_queries) for query_scores in rare_sums]
            ).T
            is_candidate = (
                rare_scores + doc_bounds[may_qualify]
                >= top_k.thresholds[active_queries, None]
            )
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            if len(rows):
                scores = rare_scores[rows][:, columns] + batch.common_sums(
                    active_queries[rows], impact_matrix[:, columns]
                )
                top_k.offer(active_queries[rows], scores, self._ids[docs[columns]])

    def _postings(self, term_indices: np.ndarray, mask: np.ndarray) -> _Postings:
        indices = np.flatnonzero(mask)
        starts = np.searchsorted(indices, self._starts)
        return _Postings(
            starts, term_indices.take(indices), self._impacts.take(indices)
        )


def _upper_bounds(impacts: np.ndarray) -> np.ndarray:
    """Cast impacts to float32, scaled up to cover the worst-case rounding error of summing rows."""
    safety_factor = 1 + (len(impacts) + 1) * float(np.finfo(np.float32).eps)
    return (impacts * safety_factor).astype(np.float32)
