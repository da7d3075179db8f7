"""Count tokens with a given tokenizer in one scan, without a shuffle.

An Arrow UDF splits texts at safe boundaries, tokenizes the pieces in batches of roughly equal byte
size, and keeps only the token counts. Token ids never leave the task.
"""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.arrays import (
    DictionaryEncodedPieces,
    slice_by_size,
    lengths_to_offsets,
    rebatch_texts,
)
from statloom.llm.corpus import text_or_empty
from statloom.llm.safe_cuts import cut_safely, uncut

_SPLIT_BATCH_BYTES = 1 << 21

# Limits for the per-task token count cache: number of pieces and characters per piece.
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_CHARS = 32


class _TokenCounter(NamedTuple):
    """Tokenizer-specific functions to split texts into pieces and count the tokens per piece."""

    cut: Callable[[pa.Array], DictionaryEncodedPieces]
    lengths: Callable[[list[str]], list[int]]


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = 1 << 16
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full text.

    ``tokenizer_path`` is a ``.json`` file from the tokenizers library or a SentencePiece
    ``.model``. It is read on the driver and serialized with the tasks. No special tokens are added,
    there is no truncation or padding, and special token strings in a text follow the library's
    defaults. Texts are only split if the tokenizer's configuration guarantees that this is safe.

    NULL or empty text has 0 tokens, invalid UTF-8 bytes count as U+FFFD, and a span with no safe
    boundary is encoded whole regardless of its length. Each row is counted independently.
    """
    path = Path(tokenizer_path)
    loaders = {".json": _load_json_counter, ".model": _load_sentencepiece_counter}
    if path.suffix not in loaders:
        raise ValueError(
            f"A tokenizer file ends in .json or .model, unlike {path.name}."
        )
    load_counter = loaders[path.suffix]
    model = path.read_bytes()

    @F.arrow_udf("long")
    def count_tokens(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter, cache = load_counter(model), {}
        for texts in rebatch_texts(arrays, _SPLIT_BATCH_BYTES):
            pieces = counter.cut(texts)
            token_counts = _count_piece_tokens(
                pieces.distinct, counter, cache, batch_bytes
            )
            yield pa.array(
                np.diff(
                    lengths_to_offsets(token_counts[pieces.numbers])[pieces.offsets]
                )
            )

    return docs.withColumn("n_tokens", count_tokens(F.make_valid_utf8(text_or_empty())))


def _count_piece_tokens(
    distinct_pieces: pa.Array,
    counter: _TokenCounter,
    cache: dict[str, int],
    batch_bytes: int,
) -> np.ndarray:
    pieces = distinct_pieces.to_numpy(zero_copy_only=False)
    token_counts = np.array([cache.get(piece, -1) for piece in pieces], np.int64)
    cache_misses = np.flatnonzero(token_counts < 0)
    for chunk in slice_by_size(
        pc.binary_length(distinct_pieces).to_numpy()[cache_misses], batch_bytes
    ):
        batch = pieces[cache_misses[chunk]].tolist()
        token_counts[cache_misses[chunk]] = batch_counts = counter.lengths(batch)
        if len(cache) < _MAX_CACHED_PIECES:
            cache.update(
                (p, n)
                for p, n in zip(batch, batch_counts)
                if len(p) <= _MAX_CACHED_PIECE_CHARS
            )
    return token_counts


def _load_json_counter(model: bytes) -> _TokenCounter:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_tokens(pieces: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(pieces, add_special_tokens=False))
        )

    config = json.loads(model)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    can_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config.get("normalizer")
        and not any(
            " " in t["content"] or t["rstrip"] for t in config.get("added_tokens", [])
        )
    )
    return _TokenCounter(cut_safely if can_split else uncut, count_tokens)


def _load_sentencepiece_counter(model: bytes) -> _TokenCounter:
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)

    def count_tokens(pieces: list[str]) -> list[int]:
        return list(map(len, tokenizer.encode(pieces, num_threads=1)))

    tokens = tokenizer.id_to_piece(list(range(len(tokenizer))))
    has_multiword_tokens = any("▁" in token.lstrip("▁") for token in tokens)
    if has_multiword_tokens or tokenizer.normalize("a  b ") != "▁a▁▁b▁":
        return _TokenCounter(uncut, count_tokens)

    # The model prepends a space to its input. Make every piece, including the first, start with a
    # space, then strip that space before encoding.
    def split_texts(texts: pa.Array) -> DictionaryEncodedPieces:
        return cut_safely(pc.utf8_replace_slice(texts, 0, 0, " "))

    return _TokenCounter(
        split_texts, lambda pieces: count_tokens([piece[1:] for piece in pieces])
    )
