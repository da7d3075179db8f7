"""Tokenize a corpus once and store it in blocks, for operators that make multiple passes.

Each block is one row holding a few megabytes of whole documents, dictionary-encoded as 64-bit
word hashes and a sequence of dictionary indices. This takes less than half the size of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.arrays import (
    slice_by_size,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    compress_ints,
    mix_hashes,
    decompress_ints,
)
from statloom.llm.corpus import DIGEST, ID, KEY, select_with_key, text_or_empty

KEY_FIELDS = f"{ID} long, {DIGEST} long"

_SCHEMA = (
    f"{ID} array<long>, {DIGEST} array<long>, n_docs long, n_words long, "
    "lengths binary, vocabulary binary, words binary"
)


@dataclass(frozen=True)
class WordBlock:
    """Documents with their keys and word counts. ``words`` indexes the sorted ``vocabulary``."""

    keys: dict[str, np.ndarray]
    lengths: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> "WordBlock":
        """Deserialize a row produced by ``build_word_blocks``."""
        keys = {name: np.array(row[name], np.int64) for name in KEY}
        vocabulary = decompress_ints(row["vocabulary"], np.uint64)
        return cls(
            keys,
            decompress_ints(row["lengths"]),
            vocabulary,
            decompress_ints(row["words"], np.int32),
        )

    def ngrams(self, max_order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each word, for n from 1 to ``max_order``.

        N-grams ending in a document's first n - 1 words cross its boundary and are invalid.
        """
        hashes = unigram_hashes = self.vocabulary[self.words]
        yield unigram_hashes
        for _ in range(1, max_order):
            hashes = np.roll(mix_hashes(hashes), 1) + unigram_hashes
            yield hashes


def build_word_blocks(
    docs: DataFrame, block_bytes: int = 1 << 22, block_docs: int = 8192
) -> DataFrame:
    """Lowercase A-Z, tokenize on ASCII whitespace and pack the documents into blocks.

    A document larger than ``block_bytes`` gets its own block. Block IDs are nondeterministic, so
    the result must be materialized before use.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for block_slice in slice_by_size(
                np.maximum(sizes, block_bytes // block_docs), block_bytes
            ):
                yield pa.RecordBatch.from_pylist([_build_block_row(batch[block_slice])])

    blocks = select_with_key(docs, text_or_empty().alias("text")).mapInArrow(
        encode_batches, _SCHEMA
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def corpus_size(blocks: DataFrame) -> tuple[int, int]:
    """Return the total document and word counts of materialized blocks."""
    n_docs, n_words = blocks.agg(F.sum("n_docs"), F.sum("n_words")).first()
    return n_docs or 0, n_words or 0


def _build_block_row(docs: pa.RecordBatch) -> dict:
    data, offsets = flatten_bytes(pc.ascii_lower(docs["text"]))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = to_binary_array(
        data[in_word], lengths_to_offsets(word_ends - word_starts + 1)
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    vocabulary, vocab_indices = np.unique(hashes, return_inverse=True)
    return {
        **{name: docs[name].to_numpy() for name in KEY},
        "n_docs": docs.num_rows,
        "n_words": len(word_starts),
        "lengths": compress_ints(np.diff(np.searchsorted(word_starts, offsets))),
        "vocabulary": compress_ints(vocabulary),
        "words": compress_ints(vocab_indices[encoded.indices.to_numpy()]),
    }
