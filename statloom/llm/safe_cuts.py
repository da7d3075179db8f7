"""Split texts at boundaries that subword tokenizers already use: before a space after a word.

No token spans such a boundary or depends on the text beyond it, so the pieces can be deduplicated
and tokenized independently.
"""

import numpy as np
import pyarrow as pa

from statloom.llm.arrays import (
    DictionaryEncodedPieces,
    flatten_bytes,
    split_into_pieces,
)

# All characters that a tokenizer may treat as whitespace, plus SentencePiece's space marker.
_WHITESPACE_CHARS = [
    *(character for character in map(chr, range(0x3001)) if character.isspace()),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    "\N{LOWER ONE EIGHTH BLOCK}",
]


def cut_safely(texts: pa.Array) -> DictionaryEncodedPieces:
    """Split valid UTF-8 texts at every safe boundary. A final space is not split off by itself."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    is_safe = (
        ~_build_whitespace_suffix_table()[data[spaces - 2], data[spaces - 1]]
        & ~is_boundary[spaces + 1]
    )
    is_boundary[spaces[is_safe]] = True
    return split_into_pieces(data, np.flatnonzero(is_boundary), offsets)


def uncut(texts: pa.Array) -> DictionaryEncodedPieces:
    """Return each text as a single piece. Empty texts produce no pieces."""
    data, offsets = flatten_bytes(texts)
    return split_into_pieces(data, np.unique(offsets), offsets)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table marking the byte pairs that can end a whitespace character."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, _WHITESPACE_CHARS):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table
