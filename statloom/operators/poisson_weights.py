"""Poisson bootstrap weights (occurrences of each row per resample), drawn with NumPy in a task."""

import math
from collections.abc import Iterator
from functools import cached_property
from statistics import NormalDist

import numpy as np

# The increment, shifts and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31

# Each draw starts from 16 random bits. For small counts, 12 of them index into a guide table.
_DRAWS_PER_WORD = 4
_GUIDE_CELLS = 1 << 12
_AMBIGUOUS_CELL = 255
_MAX_SMALL_COUNT = 128

# Number of weights drawn per block, sized to fit in the CPU cache.
_WEIGHTS_PER_BLOCK = 1 << 16


class PoissonWeights:
    """Deterministic resampling weights that depend only on a unit's key, count and replicate.

    A unit represents ``count`` identical rows. Each row occurs a Poisson(1) number of times in a
    resample, so the unit's weight is a single Poisson draw with mean ``count``.
    """

    def __init__(self, replicates: int):
        self.replicates = replicates
        self._words = np.arange(1, math.ceil(replicates / _DRAWS_PER_WORD) + 1)
        self._guides: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def draw(self, keys: np.ndarray, count: int) -> np.ndarray:
        """Draw a ``(len(keys), replicates)`` array of weights for units with the same count.

        Small counts use exact inverse transform sampling. Most guide table cells map to a single
        outcome; draws in ambiguous cells are resolved with 64 additional random bits.
        """
        if count > _MAX_SMALL_COUNT:
            return self._draw_large(keys, np.full(len(keys), count))
        if count not in self._guides:
            self._guides[count] = _build_guide_table(count)
        guide, cdf = self._guides[count]
        cells = self._bits(keys) & np.uint16(_GUIDE_CELLS - 1)
        weights = guide.take(cells, mode="wrap")
        rows, cols = np.divmod(
            np.flatnonzero(weights == _AMBIGUOUS_CELL), self.replicates
        )
        cell_offsets = _generate_random_words(keys[rows], -cols) / 2.0**64
        uniform_draws = (cells[rows, cols] + cell_offsets) / _GUIDE_CELLS
        weights[rows, cols] = np.searchsorted(cdf, uniform_draws, "right")
        return weights

    def blocks(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(indices, weights)`` blocks for units with arbitrary counts."""
        capped_counts = np.minimum(counts, _MAX_SMALL_COUNT + 1)
        order = np.argsort(capped_counts, kind="stable")
        block_size = max(_WEIGHTS_PER_BLOCK // self.replicates, 1)
        for group_indices in np.split(
            order, np.flatnonzero(np.diff(capped_counts[order])) + 1
        ):
            for start in range(0, len(group_indices), block_size):
                indices = group_indices[start : start + block_size]
                if counts[indices[0]] > _MAX_SMALL_COUNT:
                    yield indices, self._draw_large(keys[indices], counts[indices])
                else:
                    yield indices, self.draw(keys[indices], int(counts[indices[0]]))

    def _draw_large(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Draw weights using the normal asymptotic expansion in Giles, "Algorithm 955", 2016."""
        z = self._normal_quantiles.take(self._bits(keys))
        stddev = np.sqrt(counts)[:, None]
        offsets = z * (
            z * (z * (-1 / 72 / stddev) + 1 / 6) + (stddev - 1 / 36 / stddev)
        )
        return (offsets + (counts[:, None] + 1 / 3)).astype(np.int64)

    def _bits(self, keys: np.ndarray) -> np.ndarray:
        return _generate_random_words(keys[:, None], self._words).view(np.uint16)[
            :, : self.replicates
        ]

    @cached_property
    def _normal_quantiles(self) -> np.ndarray:
        midpoints = (np.arange(1 << 16) + 0.5) / (1 << 16)
        return np.fromiter(map(NormalDist().inv_cdf, midpoints.tolist()), float)


def _generate_random_words(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the 64-bit words at ``positions`` in the SplitMix64 sequences seeded by ``keys``."""
    words = keys.view(np.uint64) + positions.view(np.uint64) * np.uint64(_INCREMENT)
    for shift, multiplier in _MIXING_STEPS:
        words ^= words >> np.uint64(shift)
        words *= np.uint64(multiplier)
    words ^= words >> np.uint64(_LAST_SHIFT)
    return words


def _build_guide_table(mean: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a table of Poisson outcomes for equal-width cells of [0, 1), along with the CDF."""
    outcomes = np.arange(1, _AMBIGUOUS_CELL - 1)
    cdf = np.cumsum(np.cumprod(np.append(math.exp(-mean), mean / outcomes)))
    edge_outcomes = np.searchsorted(
        cdf, np.arange(_GUIDE_CELLS) / _GUIDE_CELLS, "right"
    )
    is_unambiguous = edge_outcomes == np.append(edge_outcomes[1:], _AMBIGUOUS_CELL)
    return (
        np.where(is_unambiguous, edge_outcomes, _AMBIGUOUS_CELL).astype(np.uint8),
        cdf,
    )
