"""Compute one tile of the product of a sparse incidence matrix and its transpose."""

import numpy as np

from statloom.llm.arrays import (
    slice_by_size,
    argsort_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    is_run_start,
)

# Accumulating one pair of sparse entries costs about as much as this many dense product cells.
_CELLS_PER_PAIR = 128
_STEP_ENTRIES = 1 << 20


def count_overlaps(
    items: np.ndarray, sizes: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right``.

    ``items`` holds the concatenated sets as 64-bit hashes. Rare items are counted pair by pair,
    while frequent items are counted with a dense matrix multiplication.
    """
    order = argsort_hashes(items)
    rows = parent_indices(sizes)[order]
    columns = np.cumsum(is_run_start(items[order])) - 1
    lhs, rhs = (
        _IncidenceMatrix(rows, columns, row_slice) for row_slice in (left, right)
    )
    product = np.zeros((lhs.height, rhs.height), np.int64)
    is_dense = lhs.counts * rhs.counts * _CELLS_PER_PAIR > product.size

    pair_counts = np.where(is_dense, 0, rhs.counts)[lhs.columns]
    for batch in slice_by_size(pair_counts, _STEP_ENTRIES):
        rhs_rows = rhs.rows[
            concat_ranges(rhs.starts[lhs.columns[batch]], pair_counts[batch])
        ]
        flat_indices = (
            np.repeat(lhs.rows[batch] * rhs.height, pair_counts[batch]) + rhs_rows
        )
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )

    dense_columns = np.flatnonzero(is_dense)
    batch_size = max(_STEP_ENTRIES // len(sizes), 1)
    for start in range(0, len(dense_columns), batch_size):
        batch_columns = dense_columns[start : start + batch_size]
        product += (lhs.dense(batch_columns).T @ rhs.dense(batch_columns)).astype(
            np.int64
        )
    return product


class _IncidenceMatrix:
    """A row slice of a sparse incidence matrix, with entries sorted by column."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, row_slice: slice):
        in_slice = (rows >= row_slice.start) & (rows < row_slice.stop)
        self.height = row_slice.stop - row_slice.start
        self.rows = rows[in_slice] - row_slice.start
        self.columns = columns[in_slice]
        self.counts = np.bincount(self.columns, minlength=columns[-1] + 1)
        self.starts = lengths_to_offsets(self.counts)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as the rows of a dense 0/1 matrix."""
        block = np.zeros((len(columns), self.height), np.float32)
        counts = self.counts[columns]
        block[
            parent_indices(counts),
            self.rows[concat_ranges(self.starts[columns], counts)],
        ] = 1
        return block


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given undirected edges."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
