"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Suffixes that start at the residues of a difference cover are ranked first. For any two positions,
some shift smaller than the period moves both into this sample. Two suffixes that share their first
period of bytes can therefore be ordered by two sample ranks, however long their common prefix is.
The suffix array is then produced one bucket at a time and is never fully materialized.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from statloom.llm.arrays import run_lengths, is_run_start

# Every residue modulo 64 is the difference of two elements of the cover.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SPLITTER_SAMPLES = 32


class SuffixSorter:
    """Sorts the suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._text = np.concatenate([text, np.zeros(2 * PERIOD, np.uint8)])
        residues = np.arange(PERIOD)
        in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
        self._shifts = (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)
        self._slots = np.searchsorted(DIFFERENCE_COVER, residues)
        self._sample_ranks = self._rank_sample()

    def buckets(
        self, positions: np.ndarray, bucket_size: int, prefix: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes at ``positions`` in sorted order, in buckets of about ``bucket_size``.

        Suffixes that share their first ``prefix`` bytes are placed in the same bucket.
        """
        key_width = min(prefix, 8)
        prefix_keys = (
            self.prefixes(positions, key_width)
            .astype("S8")
            .view(">u8")
            .astype(np.uint64)
        )
        step = max(bucket_size // _SPLITTER_SAMPLES, 1)
        splitters = np.unique(np.sort(prefix_keys[::step])[:: bucket_size // step])
        bucket_ids = np.searchsorted(splitters[1:], prefix_keys, "right")
        for bucket in range(len(splitters)):
            yield self._sorted(positions[bucket_ids == bucket])

    def prefixes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return each suffix's first ``length`` bytes as a fixed-width string NumPy can compare."""
        return (
            sliding_window_view(self._text, length)[positions]
            .view(f"S{length}")
            .ravel()
        )

    def _sorted_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by the first ``PERIOD`` bytes and a mask of tie group starts."""
        prefixes = self.prefixes(positions, PERIOD)
        order = np.argsort(prefixes, kind="stable")
        return order, is_run_start(prefixes[order])

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling.

        Advancing a sample position by a multiple of the period gives another sample position.
        """
        sample = (np.arange(0, self._size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        sample = sample[sample < self._size]
        tied, run_starts = self._sorted_by_period(sample)
        indices = np.arange(len(sample))
        ranks = np.zeros(len(sample), np.int64)
        n_periods = 1
        while len(tied):
            sizes = run_lengths(run_starts)
            ranks[tied] = np.repeat(indices[run_starts], sizes)
            still_tied = np.repeat(sizes > 1, sizes)
            tied = tied[still_tied]
            indices = indices[still_tied]
            next_ranks = self._ranks_at(sample[tied] + n_periods * PERIOD, ranks)
            rank_pairs = (ranks[tied] << 34) + next_ranks
            order = np.argsort(rank_pairs, kind="stable")
            tied = tied[order]
            run_starts = is_run_start(rank_pairs[order])
            n_periods = 2 * n_periods
        return ranks

    def _ranks_at(self, positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Look up the sample ranks at ``positions``.

        Past the end of the text, ranks are negative and decreasing, so shorter suffixes sort first.
        """
        slots = (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._slots[positions % PERIOD]
        )
        distance_to_end = self._size - 1 - positions
        return np.where(
            distance_to_end < 0, distance_to_end, ranks.take(slots, mode="clip")
        )

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all tie groups at once by rank."""
        order, run_starts = self._sorted_by_period(positions)
        result = positions[order]
        indices = np.arange(len(positions))
        rng = np.random.default_rng(0)
        while len(indices):
            sizes = run_lengths(run_starts)
            indices = indices[np.repeat(sizes > 1, sizes)]
            sizes = sizes[sizes > 1]
            tied = result[indices]
            pivot_indices = np.repeat(np.cumsum(sizes) - 1 - rng.integers(sizes), sizes)
            pivots = tied[pivot_indices]
            shifts = self._shifts[tied % PERIOD, pivots % PERIOD]
            ranks, pivot_ranks = (
                self._ranks_at(pos + shifts, self._sample_ranks)
                for pos in (tied, pivots)
            )
            partition_keys = 3 * pivot_indices + np.sign(ranks - pivot_ranks)
            order = np.argsort(partition_keys, kind="stable")
            result[indices], run_starts = tied[order], is_run_start(
                partition_keys[order]
            )
        return result


def is_first_occurrence(
    text: np.ndarray, positions: np.ndarray, length: int, bucket_size: int = 1 << 13
) -> np.ndarray:
    """Flag the first occurrence, among ``positions``, of each substring of ``length`` bytes.

    Suffixes with a common prefix of that length are adjacent in the suffix array.
    """
    sorter = SuffixSorter(text)
    is_first = np.zeros(len(text), bool)
    for suffixes in sorter.buckets(positions, bucket_size, length):
        run_offsets = np.flatnonzero(is_run_start(sorter.prefixes(suffixes, length)))
        is_first[np.minimum.reduceat(suffixes, run_offsets)] = True
    return is_first[positions]
