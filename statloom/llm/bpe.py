"""Byte-level BPE tokenization of a corpus, encoding each distinct word exactly once.

Words from all texts are deduplicated into a vocabulary table and encoded. The token ids are then
joined back to the word occurrences and sorted by position. Word frequencies are heavily skewed, so
the join is split in two: a bounded number of the most frequent words is broadcast, and the rest
are exploded with their positions and shuffle-joined, free of hot keys. Rare-word ids are joined to
the ``outline`` column instead of the text. It holds the frequency ranks of the frequent words and
is about a third of the size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.arrays import (
    DictionaryEncodedPieces,
    slice_by_size,
    from_varints,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_texts,
    to_varints,
)
from statloom.llm.bpe_words import Ranks, encode_word, read_ranks, split_words
from statloom.llm.corpus import (
    KEY,
    ROW,
    join_results_to_rows,
    select_with_key,
    let,
    with_scalar_lookup,
    unpack_rows,
)
from statloom.llm.scratch import checkpoint_result, scratch_space
from statloom.operators.prepare import create_local_dataframe

_BATCH_BYTES = 1 << 21

# Only words up to this length are broadcast, which bounds the byte size as well as the row count.
_FREQUENT_WORD_BYTES = 32


def with_token_ids(
    docs: DataFrame, ranks_file: str, frequent_words: int = 1 << 19
) -> DataFrame:
    """Add ``token_ids``: the full text encoded with the merge ranks from a ``.tiktoken`` file.

    No special tokens are used. At most ``frequent_words`` words are broadcast; this limit does not
    affect the result. NULL or empty text yields an empty array, and invalid UTF-8 bytes are
    encoded as U+FFFD. Each row gets the tokens of its own text, regardless of its ``doc_id``.
    """
    spark = docs.sparkSession
    ranks = read_ranks(ranks_file)
    texts = select_with_key(docs, F.make_valid_utf8("text").alias("text"))
    with scratch_space(spark) as scratch:
        vocabulary = scratch.store(_encode_words(_count_words(texts), ranks))
        frequent_vocab = spark.sparkContext.broadcast(
            _collect_frequent_words(vocabulary, frequent_words)
        )
        rare_words = _explode_rare_words(texts, frequent_vocab).join(vocabulary, "word")
        ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
        rare_ids = checkpoint_result(
            rare_words.groupBy(*KEY).agg(ordered_ids.alias("rare_ids"))
        )
    rows = join_results_to_rows(
        docs, rare_ids, _word_rank_column(frequent_vocab).alias("outline")
    )
    # Wrap in a generator so the ids are computed once, however many expressions reference them.
    ids = F.explode(F.array(_assemble_token_ids(frequent_vocab))).alias("ids")
    return unpack_rows(rows.select(ROW, ids), token_ids=F.col("ids"))


def with_decoded_bytes(rows: DataFrame, ranks_file: str) -> DataFrame:
    """Decode the ``token_ids`` array to bytes and add them as the ``decoded`` column.

    Ids are resolved against a lookup table with one entry per token. Each task has its own copy,
    which preserves token order and avoids a shuffle. A NULL or empty array yields empty bytes,
    and an array containing a NULL or unknown id yields NULL.
    """

    def concat_tokens(tokens: Column) -> Column:
        return F.when(
            ~F.exists(tokens, F.isnull), F.array_join(tokens, "").cast("binary")
        )

    def decode(ids: Column, token_bytes: Column) -> Column:
        return let(
            F.transform(ids, lambda token_id: F.get(token_bytes, token_id)),
            concat_tokens,
        )

    ids = F.coalesce("token_ids", F.array())
    token_table = _build_token_table(rows.sparkSession, ranks_file)
    return unpack_rows(
        with_scalar_lookup(rows, ids, token_table, decode), decoded=F.col("result")
    )


def _build_token_table(spark: SparkSession, ranks_file: str) -> DataFrame:
    """Build a single-row array of token bytes indexed by id, cast to strings for ``array_join``."""
    tokens_by_id = {rank: token for token, rank in read_ranks(ranks_file).items()}
    tokens = [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]
    table = create_local_dataframe(spark, [(tokens,)], "tokens array<binary>")
    return table.select(F.col("tokens").cast("array<string>"))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_texts((batch["text"] for batch in batches), _BATCH_BYTES):
            words = split_words(batch)
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.numbers)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _encode_words(words: DataFrame, ranks: Ranks) -> DataFrame:
    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        ids = [
            encode_word(word, ranks) for word in batch.cast(pa.binary()).to_numpy(False)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return words.withColumn("ids", encode("word"))


def _collect_frequent_words(
    vocabulary: DataFrame, limit: int
) -> tuple[pa.Array, pa.Array]:
    """Collect up to ``limit`` of the most frequent short words and their token ids."""
    short_words = vocabulary.filter(F.octet_length("word") <= _FREQUENT_WORD_BYTES)
    # With 16 buckets per power of two, 64-bit counts need at most about a thousand buckets.
    bucket = F.floor(F.log2("count") * 16).alias("band")
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([size for _, size in histogram]) <= limit
    cutoff = max(
        (
            bucket_id
            for (bucket_id, _), fits in zip(histogram, within_limit)
            if not fits
        ),
        default=-1,
    )
    top_words = (
        short_words.filter(bucket > cutoff).toArrow().sort_by([("count", "descending")])
    )
    return top_words["word"].combine_chunks(), top_words["ids"].combine_chunks()


def _frequency_ranks(
    words: DictionaryEncodedPieces, frequent_vocab: Broadcast
) -> np.ndarray:
    """Return the 1-based frequency rank of the word at each position, or 0 for rare words."""
    matches = (
        pc.index_in(frequent_vocab.value[0], words.distinct).fill_null(-1).to_numpy()
    )
    matched_indices = np.flatnonzero(matches >= 0)
    ranks = np.zeros(len(words.distinct), np.int32)
    ranks[matches[matched_indices]] = matched_indices + 1
    return ranks[words.numbers]


def _explode_rare_words(texts: DataFrame, frequent_vocab: Broadcast) -> DataFrame:
    """Return one row for each occurrence of a word that is not broadcast."""

    @F.arrow_udf("array<struct<position: int, word: string>>")
    def find_rare_words(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in map(split_words, rebatch_texts(arrays, _BATCH_BYTES)):
            rare_indices = np.flatnonzero(_frequency_ranks(words, frequent_vocab) == 0)
            positions = concat_ranges(0, np.diff(words.offsets))[rare_indices].astype(
                np.int32
            )
            fields = [positions, words.distinct.take(words.numbers[rare_indices])]
            occurrences = pa.StructArray.from_arrays(fields, ["position", "word"])
            yield to_list_array(
                occurrences, np.searchsorted(rare_indices, words.offsets)
            )

    return texts.select(*KEY, F.inline(find_rare_words("text")))


def _word_rank_column(frequent_vocab: Broadcast) -> Column:
    @F.arrow_udf("binary")
    def encode_word_ranks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in map(split_words, rebatch_texts(arrays, _BATCH_BYTES)):
            yield to_varints(_frequency_ranks(words, frequent_vocab), words.offsets)

    return encode_word_ranks(F.make_valid_utf8("text"))


def _assemble_token_ids(frequent_vocab: Broadcast) -> Column:
    """Merge the broadcast token ids of frequent words with ``rare_ids``, in word order."""

    @F.arrow_udf("array<int>")
    def assemble(arrays: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        _, frequent_ids = frequent_vocab.value
        for encoded_ranks, rare_ids in arrays:
            for batch_slice in slice_by_size(
                pc.binary_length(encoded_ranks).to_numpy(), _BATCH_BYTES // 4
            ):
                (ranks, offsets), batch_rare_ids = (
                    from_varints(encoded_ranks[batch_slice]),
                    rare_ids[batch_slice].flatten(),
                )
                ranks[ranks == 0] = (
                    len(frequent_ids) + 1 + np.arange(len(batch_rare_ids))
                )
                ids_by_word = pa.concat_arrays(
                    [frequent_ids, batch_rare_ids.cast(frequent_ids.type)]
                ).take(ranks - 1)
                yield to_list_array(
                    ids_by_word.flatten(),
                    lengths_to_offsets(list_lengths(ids_by_word))[offsets],
                )

    return assemble("outline", "rare_ids")
