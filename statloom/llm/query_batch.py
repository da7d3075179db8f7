"""Batch queries with shared terms so that each posting is scored for all of them at once."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from statloom.llm.arrays import (
    slice_by_size,
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
)

# A term is common if at least one in this many queries uses it. Both kinds are scored in full.
_COMMON_TERM_RATIO = 20
_MAX_COMMON_TERMS = 1024

# Chunk sizes chosen to fit in the CPU cache.
_STEP_MATCHES = 1 << 16
_STEP_QUERIES = 256

_KMEANS_TERMS = 256
_KMEANS_ITERATIONS = 5
_MAX_CLUSTERS = 32
_CLUSTER_MERGE_THRESHOLD = 0.7


class QueryBatch:
    """Queries stored as a binary matrix for common terms and an inverted index for the rest.

    Term ids are assigned by descending query frequency, so common terms come first.
    """

    def __init__(self, vocabulary: np.ndarray, terms: np.ndarray, lengths: np.ndarray):
        """Query ``i`` has the next ``lengths[i]`` ``terms``, which index the sorted vocabulary."""
        query_freqs = np.bincount(terms, minlength=len(vocabulary))
        freq_order = np.argsort(-query_freqs, kind="stable")
        self._vocabulary = vocabulary
        self._numbers = np.empty(len(query_freqs), np.int32)
        self._numbers[freq_order] = np.arange(len(query_freqs))
        self._n_users = query_freqs[freq_order].astype(np.int32)
        term_query_pairs = (self._numbers.astype(np.int64) << 32)[terms]
        term_query_pairs |= parent_indices(lengths)
        term_query_pairs.sort()
        query_ids = term_query_pairs.astype(np.min_scalar_type(len(lengths)))
        self._users = to_binary_array(query_ids, lengths_to_offsets(self._n_users))
        self._user_type = query_ids.dtype
        self.n_common = min(
            np.count_nonzero(query_freqs * _COMMON_TERM_RATIO >= len(lengths)),
            _MAX_COMMON_TERMS,
        )
        common_term_ids = parent_indices(self._n_users[: self.n_common])
        self._uses = np.zeros((len(lengths), self.n_common), np.uint8)
        self._uses[query_ids[: len(common_term_ids)], common_term_ids] = 1

    def numbers_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 if no query uses the term."""
        if not len(self._vocabulary):
            return np.full(len(hashes), -1)
        indices = np.searchsorted(self._vocabulary[:-1], hashes)
        return np.where(self._vocabulary[indices] == hashes, self._numbers[indices], -1)

    def common_sums(self, query_ids: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """For each given query, sum the rows of ``impacts`` for its common terms."""
        sums = np.empty((len(query_ids), impacts.shape[1]), impacts.dtype)
        for start in range(0, len(query_ids), _STEP_QUERIES):
            chunk = slice(start, start + _STEP_QUERIES)
            query_term_matrix = self._uses.take(query_ids[chunk], axis=0).astype(
                impacts.dtype
            )
            np.matmul(query_term_matrix, impacts, out=sums[chunk])
        return sums

    def listed_sums(
        self, posting_counts: np.ndarray, terms: np.ndarray, impacts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each document's impacts summed by query.

        Document ``i`` has the next ``posting_counts[i]`` postings.
        """
        query_freqs = self._n_users.take(terms)
        doc_offsets = lengths_to_offsets(posting_counts)
        match_counts = np.diff(lengths_to_offsets(query_freqs)[doc_offsets])
        for chunk in slice_by_size(match_counts, _STEP_MATCHES):
            posting_slice = slice(doc_offsets[chunk.start], doc_offsets[chunk.stop])
            weights = np.repeat(impacts[posting_slice], query_freqs[posting_slice])
            # Arrow copies each list as one block, whereas NumPy would need an index per element.
            query_id_buffer = self._users.take(terms[posting_slice]).buffers()[2]
            query_ids = np.frombuffer(
                query_id_buffer or b"", self._user_type, len(weights)
            )
            for start, stop in pairwise(
                lengths_to_offsets(match_counts[chunk]).tolist()
            ):
                yield np.bincount(
                    query_ids[start:stop], weights[start:stop], len(self._uses)
                )


def cluster_queries(terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Assign each query a cluster id using spherical k-means on the most frequent terms.

    Clusters with similar centroids are merged, which leaves roughly one per language.
    """
    query_freqs = np.bincount(terms)
    top_terms = np.argsort(-query_freqs, kind="stable")[:_KMEANS_TERMS]
    term_to_column = np.full(len(query_freqs), -1, np.int16)
    term_to_column[top_terms] = np.arange(len(top_terms))
    top_term_positions = np.flatnonzero(term_to_column[terms] >= 0)
    features = np.zeros((len(lengths), len(top_terms)), np.float32)
    features[
        parent_indices(lengths)[top_term_positions],
        term_to_column[terms[top_term_positions]],
    ] = 1
    centroids = features[:: -(-len(features) // _MAX_CLUSTERS)]
    for _ in range(_KMEANS_ITERATIONS):
        centroids = centroids / np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), 1
        )
        is_redundant = np.tril(
            centroids @ centroids.T > _CLUSTER_MERGE_THRESHOLD, -1
        ).any(axis=1)
        cluster_ids = (features @ centroids[~is_redundant].T).argmax(axis=1)
        large_clusters = np.flatnonzero(
            np.bincount(cluster_ids) * 2 * _MAX_CLUSTERS >= len(cluster_ids)
        )
        centroids = (large_clusters[:, None] == cluster_ids).astype(
            np.float32
        ) @ features
    return cluster_ids
