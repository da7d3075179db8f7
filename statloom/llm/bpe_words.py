"""Word-level steps of byte-level BPE: pre-tokenization and byte pair merging."""

import base64
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statloom.llm.arrays import (
    DictionaryEncodedPieces,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_into_pieces,
    is_run_start,
)

# GPT-2 style pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SPACE, _LETTER, _NUMBER, _SIGN = range(4)

Ranks = dict[bytes, int]


def read_ranks(ranks_file: str) -> Ranks:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    fields = Path(ranks_file).read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            f"{ranks_file} is no byte-level vocabulary: it lacks some single bytes."
        )
    return ranks


def split_words(texts: pa.Array) -> DictionaryEncodedPieces:
    """Pre-tokenize valid UTF-8 texts with a vectorized equivalent of ``SPLIT_PATTERN``."""
    data, offsets = flatten_bytes(texts)
    data = np.concatenate([data, np.zeros(4, np.uint8)])
    char_offsets = np.flatnonzero(data >> 6 != 0b10)
    lead_bytes = data[char_offsets]
    char_classes = _classify_characters_at(data, char_offsets)
    text_boundaries = np.searchsorted(char_offsets, offsets)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[text_boundaries] = True
    is_word_start = is_run_start(char_classes) | is_text_start

    # The last whitespace character before a word is split off; a space becomes the word's prefix.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:]
    )
    is_word_start[:-1] |= is_last_space
    is_word_start[1:] &= ~(is_last_space & (lead_bytes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (lead_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (lead_bytes[matches + offset] == letter)
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return split_into_pieces(
        data,
        char_offsets[np.flatnonzero(is_word_start[: text_boundaries[-1] + 1])],
        offsets,
    )


def _classify_characters_at(data: np.ndarray, char_offsets: np.ndarray) -> np.ndarray:
    """Return the character class at each byte offset, using a lookup table for ASCII."""
    lead_bytes = data[char_offsets]
    char_classes = _classify_characters(pa.array(map(chr, range(256))))[lead_bytes]
    multibyte = np.flatnonzero(lead_bytes >= 0x80)
    characters = to_binary_array(
        data[data >= 0x80],
        lengths_to_offsets(char_offsets[multibyte + 1] - char_offsets[multibyte]),
    )
    char_classes[multibyte] = _classify_characters(characters.view(pa.string()))
    return char_classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    class_masks = {
        _SPACE: pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]"),
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in class_masks.values()]
    return np.select(conditions, list(class_masks), _SIGN).astype(np.uint8)


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Candidate merges are kept in a heap, so a word of n bytes takes O(n log n) time.
    """
    get_rank, size = ranks.get, len(word)
    if word in ranks:
        return [ranks[word]]
    # Doubly linked list of tokens, indexed by start offset: each token's end offset (0 once merged
    # into its predecessor) and the previous token's start offset.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merges = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(merges)
    while merges:
        _, start, stop = heappop(merges)
        middle = ends[start]
        if not middle or ends[middle] != stop:
            continue
        ends[start], ends[middle], prev_starts[stop] = stop, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : stop])) is not None:
            heappush(merges, (rank, prev_starts[start], stop))
        if stop < size and (rank := get_rank(word[start : ends[stop]])) is not None:
            heappush(merges, (rank, start, ends[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]
