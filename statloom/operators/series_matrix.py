"""NumPy routines for correlating blocks of time series within a single task.

Each matrix has one row per series and one column per day, with NaN for missing values.
"""

from collections.abc import Iterator

import numpy as np

# Pairs are processed in chunks of this many elements so that they fit in the CPU cache.
_CELLS_PER_STEP = 1 << 14

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4

# Correlations equal to this many decimal places are tied. The partner's row index breaks ties.
_TIE_DECIMALS = 9


def correlate_blocks(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and Pearson correlation for each left/right row pair.

    The correlation is NaN if the overlap is below ``min_days`` or either series is constant on it.
    All pairs are computed with matrix products; the few that lose precision are recomputed.
    """
    present = ~np.isnan(matrix)
    values = np.nan_to_num(_normalize_rows(matrix, present))
    mask = present.astype(np.float64)
    x = values[left]
    y = values[right].T
    has_x = mask[left]
    has_y = mask[right].T
    n_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_xx = (x * x) @ has_y
    sum_yy = has_x @ (y * y)
    with np.errstate(invalid="ignore", divide="ignore"):
        m2_x = sum_xx - sum_x**2 / n_days
        m2_y = sum_yy - sum_y**2 / n_days
        correlations = (x @ y - sum_x * sum_y / n_days) / np.sqrt(m2_x * m2_y)
    correlations[n_days < min_days] = np.nan

    unstable = (m2_x <= _CANCELLATION_THRESHOLD * sum_xx) | (
        m2_y <= _CANCELLATION_THRESHOLD * sum_yy
    )
    rows, columns = np.nonzero(unstable & (n_days >= min_days))
    for chunk in _chunk_slices(matrix, len(rows)):
        a, b = left[rows[chunk]], right[columns[chunk]]
        overlap = present[a] & present[b]
        recomputed = _rowwise_dot(
            _normalize_rows(matrix[a], overlap), _normalize_rows(matrix[b], overlap)
        )
        correlations[rows[chunk], columns[chunk]] = recomputed
    return n_days.astype(np.int64), correlations.clip(-1, 1)


def rank_correlations(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Spearman correlation of each row pair on its overlapping days.

    The result is NaN if either series is constant on the overlap. Ranks differ from pair to pair,
    but each row is sorted only once.
    """
    present = ~np.isnan(matrix)
    order = np.argsort(matrix, axis=1)
    tie_starts = np.empty_like(order)
    tie_stops = np.empty_like(order)
    for row, values in enumerate(matrix):
        tie_starts[row] = np.searchsorted(values, values, "left", order[row])
        tie_stops[row] = np.searchsorted(values, values, "right", order[row])

    def get_centred_ranks(rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
        cum_counts = np.zeros((len(rows), matrix.shape[1] + 1), np.int32)
        np.cumsum(
            _take_along_rows(mask, order[rows]),
            axis=1,
            dtype=np.int32,
            out=cum_counts[:, 1:],
        )
        n_lt = _take_along_rows(cum_counts, tie_starts[rows])
        n_le = _take_along_rows(cum_counts, tie_stops[rows])
        return (n_lt + n_le - cum_counts[:, -1:]) * mask / 2

    correlations = np.empty(len(left))
    for chunk in _chunk_slices(matrix, len(left)):
        overlap = present[left[chunk]] & present[right[chunk]]
        x = get_centred_ranks(left[chunk], overlap)
        y = get_centred_ranks(right[chunk], overlap)
        with np.errstate(invalid="ignore"):
            correlations[chunk] = _rowwise_dot(x, y) / np.sqrt(
                _rowwise_dot(x, x) * _rowwise_dot(y, y)
            )
    return correlations


def find_top_correlations(
    matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    k: int,
    min_days: int,
    chunk_size: int,
) -> dict[str, np.ndarray]:
    """For each row in either block, find the ``k`` most correlated rows in the other block.

    The blocks must be identical or disjoint. The returned columns are the row indices ``own`` and
    ``partner``, ``n``, ``pearson``, and the ``score`` used for ranking.
    """
    same_block, results = left[0] == right[0], []
    for i in range(0, len(left), chunk_size):
        for j in range(i if same_block else 0, len(right), chunk_size):
            left_chunk = left[i : i + chunk_size]
            right_chunk = right[j : j + chunk_size]
            results += _top_correlations_in_chunk(
                matrix, left_chunk, right_chunk, k, min_days
            )
        pairs = {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
        order = np.lexsort((pairs["partner"], -pairs["score"], pairs["own"]))
        sorted_rows = pairs["own"][order]
        top_k = order[
            np.arange(len(sorted_rows)) - np.searchsorted(sorted_rows, sorted_rows) < k
        ]
        results = [{name: column[top_k] for name, column in pairs.items()}]
    return results[0]


def _top_correlations_in_chunk(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray, k: int, min_days: int
) -> Iterator[dict[str, np.ndarray]]:
    rows = np.union1d(left, right)
    n_days, pearson = correlate_blocks(
        matrix[rows], *map(rows.searchsorted, (left, right)), min_days
    )
    views = [(left, right, n_days, pearson)]
    if left[0] == right[0]:
        np.fill_diagonal(pearson, np.nan)
    else:
        views.append((right, left, n_days.T, pearson.T))
    for source_rows, partner_rows, n, correlations in views:
        scores = correlations.round(_TIE_DECIMALS)
        indices = top_k_per_row(scores, k)
        metrics = {
            "n": n[indices],
            "pearson": correlations[indices],
            "score": scores[indices],
        }
        yield {
            "own": source_rows[indices[0]],
            "partner": partner_rows[indices[1]],
            **metrics,
        }


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``k`` largest scores in each row.

    NaN is ignored, and ties are broken by the lowest column index.
    """
    remaining = np.ascontiguousarray(np.nan_to_num(scores, nan=-np.inf))
    row_indices = np.arange(len(remaining))
    rows, columns = [], []
    for _ in range(k):
        max_columns = remaining.argmax(axis=1)
        is_valid = remaining[row_indices, max_columns] > -np.inf
        rows.append(row_indices[is_valid])
        columns.append(max_columns[is_valid])
        remaining[row_indices, max_columns] = -np.inf
    return np.concatenate(rows), np.concatenate(columns)


def _chunk_slices(matrix: np.ndarray, num_pairs: int) -> Iterator[slice]:
    chunk_size = max(_CELLS_PER_STEP // max(matrix.shape[1], 1), 1)
    return (
        slice(start, start + chunk_size) for start in range(0, num_pairs, chunk_size)
    )


def _normalize_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise each row where ``mask`` is true. Constant rows become all NaN."""
    # Subtract the minimum first so a constant row is exactly 0; its mean may have rounding error.
    row_min = np.min(values, axis=1, where=mask, initial=np.inf, keepdims=True)
    shifted = np.where(mask, values - row_min, 0.0)
    with np.errstate(invalid="ignore", divide="ignore"):
        shifted -= mask * (shifted.sum(axis=1) / mask.sum(axis=1))[:, None]
        return shifted / np.sqrt(_rowwise_dot(shifted, shifted))[:, None]


def _rowwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.einsum("rd,rd->r", x, y)


def _take_along_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by per-row column indices, like ``take_along_axis`` at about half the cost."""
    return matrix.take(indices + np.arange(len(matrix))[:, None] * matrix.shape[1])
