"""A bit-parallel automaton that matches many glob patterns at once (Shift-And with self-loops).

Each pattern uses one bit for its start state and one for each byte it must consume. The bits of
all patterns are packed into as many 64-bit words as needed. Reading a byte advances all
patterns together: ``state = (state << 1) & enters[byte] | state & stays[byte]``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from statloom.llm.arrays import flatten_bytes

_BYTES = np.arange(256)
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class GlobAutomaton:
    """Bitmasks with one column per state word. ``last_bits`` holds each pattern's accepting bit."""

    initial: np.ndarray
    accepting: np.ndarray
    enters: np.ndarray
    stays: np.ndarray
    last_bits: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str], separator: str) -> "GlobAutomaton":
        """Compile glob patterns into a single automaton.

        ``*`` matches zero or more characters and ``?`` exactly one. Neither matches the separator.
        """
        transitions = [
            list(_iter_state_transitions(pattern, _BYTES != ord(separator)))
            for pattern in patterns
        ]
        state_counts = np.array([len(states) for states in transitions], np.int64)
        last_bits = np.cumsum(state_counts) - 1
        n_bits = (state_counts.sum() // 64 + 1) * 64
        initial, accepting = np.zeros((2, n_bits), bool)
        initial[last_bits - state_counts + 1] = accepting[last_bits] = True
        enters, stays = np.zeros((2, 256, n_bits), bool)
        for bit, (entry_mask, loop_mask) in enumerate(
            state for states in transitions for state in states
        ):
            enters[:, bit], stays[:, bit] = entry_mask, loop_mask
        return cls(*map(_words, (initial, accepting, enters, stays)), last_bits)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1 if none do."""
        data, offsets = flatten_bytes(texts)
        longest_first = np.argsort(-np.diff(offsets))
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]
        states = np.tile(self.initial, (len(texts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for position, n_active in enumerate(active_counts):
            state = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            states[:n_active] = shifted & self.enters[byte] | state & self.stays[byte]

        accepted = (states & self.accepting)[np.argsort(longest_first)]
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_index]
        lowest_bit = word_index * 64 + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(bits != 0, np.searchsorted(self.last_bits, lowest_bit), -1)


def _iter_state_transitions(
    pattern: str, wildcard_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte masks for the incoming transition and self-loop of each pattern state."""
    entry_mask = loop_mask = empty_mask = np.zeros(256, bool)
    for byte in pattern.encode():
        if byte == ord("*"):
            loop_mask = wildcard_mask
            continue
        yield entry_mask, loop_mask
        if byte == ord("?"):
            entry_mask = wildcard_mask & ~_IS_CONTINUATION_BYTE
            loop_mask = _IS_CONTINUATION_BYTE
        else:
            entry_mask, loop_mask = _BYTES == byte, empty_mask
    yield entry_mask, loop_mask


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")
