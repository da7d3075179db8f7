"""Exact top-k BM25 search over a sharded inverted index.

The index is partitioned by document into shards of bounded size, so frequent terms cause no task
skew. Shards are scored with corpus-wide statistics, which makes their scores comparable and the
merge exact. Queries are broadcast in chunks of bounded size, so the index is never shuffled.
Shards are searched in waves of increasing size, each starting from the score thresholds of the
earlier waves, so most shards prune aggressively and return few hits. Queries with similar terms
are batched together, so a batch spends little time on documents in another language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    compress_ints,
    iter_records,
    run_lengths,
    is_run_start,
    decompress_ints,
)
from statloom.llm.block_max_wand import Shard, TopK
from statloom.llm.corpus import ID, restore_doc_id
from statloom.llm.count_tables import NgramCounts, Ngrams, map_with_counts
from statloom.llm.query_batch import QueryBatch, cluster_queries
from statloom.llm.scratch import ScratchSpace, checkpoint_result, scratch_space
from statloom.llm.word_blocks import WordBlock, corpus_size, build_word_blocks
from statloom.operators.prepare import create_local_dataframe

_SHARD_SCHEMA = (
    "ids array<long>, doc_lengths binary, terms binary, doc_counts binary, list_lengths binary, "
    "docs binary, term_counts binary"
)
_QUERIES_SCHEMA = "ids array<long>, vocabulary binary, terms binary, lengths binary"
_HITS_SCHEMA = "batch int, slot int, query_id long, doc_id long, score double"

_BLOCK_QUERIES = 512
_BLOCK_BYTES = 1 << 21
_BATCH_QUERIES = 1 << 15
# Estimated size of a query term in a compressed batch, including vocabulary overhead.
_TERM_BYTES = 3
_WAVE_GROWTH = 4

# Impacts are quantized to this step, so sums are exact in any order and identical documents tie.
_IMPACT_STEP = 2.0**-28


@dataclass(frozen=True)
class _ScoringParams:
    """BM25 parameters and corpus-wide statistics."""

    k1: float
    b: float
    n_docs: int
    n_words: int

    def open(self, row: dict) -> Shard:
        """Decompress a stored shard and compute the impact score of each posting."""
        lengths, docs, term_freqs = (
            decompress_ints(row[name])
            for name in ("list_lengths", "docs", "term_counts")
        )
        doc_freqs = decompress_ints(row["doc_counts"])
        idf = np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = decompress_ints(row["doc_lengths"]) * (
            self.n_docs / max(self.n_words, 1)
        )
        length_norm = self.k1 * (1 - self.b + self.b * relative_length)
        impacts = (
            np.repeat(idf, lengths)
            * term_freqs
            * (self.k1 + 1)
            / (term_freqs + length_norm[docs])
        )
        impacts = np.ceil(impacts / _IMPACT_STEP) * _IMPACT_STEP
        ids = np.array(row["ids"], np.int64)
        terms = decompress_ints(row["terms"], np.uint64)
        return Shard(ids, terms, lengths, docs, impacts)


@dataclass
class _QueryChunk:
    """Compressed query batches, decompressed once per Python worker and reused across tasks."""

    rows: list[dict]

    @cached_property
    def batches(self) -> list[QueryBatch]:
        return [
            QueryBatch(
                vocabulary=decompress_ints(row["vocabulary"], np.uint64),
                terms=decompress_ints(row["terms"], np.int32),
                lengths=decompress_ints(row["lengths"]),
            )
            for row in self.rows
        ]


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    shard_bytes: int = 1 << 23,
    broadcast_bytes: int = 1 << 25,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank``, ``doc_id``, ``score``.

    Like documents, queries have ``doc_id`` and ``text`` columns. Text is split on ASCII whitespace
    with A-Z lowercased, and each distinct term of the whole query counts once. The inverse
    document frequency is ``ln(1 + (N - n + 0.5) / (n + 0.5))``. A shard holds about
    ``shard_bytes`` of text and a query chunk takes about ``broadcast_bytes``; neither setting
    affects the result.

    A document must share a term with the query to match, so NULL or empty texts never match on
    either side. Ties are broken by ascending id, NULLs last. Neither ``docs`` nor ``queries`` is
    deduplicated: every row counts as a separate document or query.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError(
            "k is at least 1, k1 is not negative, and b lies between 0 and 1."
        )
    spark = docs.sparkSession
    with scratch_space(spark) as scratch:
        index, corpus_stats = _build_index(docs, shard_bytes, scratch)
        scoring = _ScoringParams(k1, b, *corpus_stats)
        waves = sorted(
            (wave for [wave] in index.select("wave").distinct().collect()), reverse=True
        )
        results_path = f"{scratch.folder}/results"
        empty_hits = create_local_dataframe(spark, [], _HITS_SCHEMA)
        empty_hits.write.parquet(results_path)
        for chunk in _iter_query_chunks(
            _build_query_blocks(queries, scratch), broadcast_bytes, k, scratch
        ):
            chunk_broadcast, hits = spark.sparkContext.broadcast(chunk), empty_hits
            for wave in waves:
                shards = index.filter(F.col("wave") == wave)
                wave_hits = _search_shards(
                    shards, scoring, chunk_broadcast, _score_thresholds(hits, k), k
                )
                hits = scratch.store(_rank_top_k(hits.union(wave_hits), k).drop("rank"))
            _rank_top_k(hits, k).write.mode("append").parquet(results_path)
            chunk_broadcast.destroy()
        ranked = spark.read.schema(f"{_HITS_SCHEMA}, rank int").parquet(results_path)
        ids = {name: restore_doc_id(F.col(name)) for name in ("query_id", "doc_id")}
        return checkpoint_result(
            ranked.withColumns(ids).select("query_id", "rank", "doc_id", "score")
        )


def _build_index(
    docs: DataFrame, shard_bytes: int, scratch: ScratchSpace
) -> tuple[DataFrame, tuple[int, int]]:
    """Build and store the shards, and return them with the document and word counts.

    Each ``wave`` has a fixed fraction of the shard count of the next lower-numbered wave, down to
    about one shard per core.
    """
    with scratch_space(docs.sparkSession) as count_scratch:
        blocks = count_scratch.store(build_word_blocks(docs, shard_bytes))
        corpus_stats = corpus_size(blocks)
        shards = map_with_counts(
            blocks,
            _distinct_terms,
            _build_shard,
            _SHARD_SCHEMA,
            max_ngrams=corpus_stats[1],
            passes=1,
            scratch=count_scratch,
        )
        shards_per_core = max(
            blocks.count() / docs.sparkSession.sparkContext.defaultParallelism, 1
        )
        hash_fraction = F.greatest(
            F.abs(F.xxhash64("ids") / 2.0**63), F.lit(1 / shards_per_core)
        )
        index = shards.withColumn(
            "wave", F.floor(-F.log(float(_WAVE_GROWTH), hash_fraction))
        )
        return scratch.store(index, "wave"), corpus_stats


def _postings(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``(major, minor)`` pairs and their counts."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _distinct_terms(block: WordBlock) -> Ngrams:
    terms, docs, _ = _postings(block.words, parent_indices(block.lengths))
    return Ngrams(block.vocabulary[terms], docs)


def _build_shard(block: WordBlock, distinct: Ngrams, counts: NgramCounts) -> pa.Table:
    is_term_start = is_run_start(distinct.hashes)
    list_lengths = run_lengths(is_term_start)
    _, docs, term_counts = _postings(block.words, parent_indices(block.lengths))
    row = {
        "ids": block.keys[ID],
        "doc_lengths": compress_ints(block.lengths),
        "terms": compress_ints(block.vocabulary),
        "doc_counts": compress_ints(counts.in_corpus[is_term_start]),
        "list_lengths": compress_ints(list_lengths),
        "docs": compress_ints(docs),
        "term_counts": compress_ints(term_counts),
    }
    return pa.Table.from_pylist([row])


def _build_query_blocks(queries: DataFrame, scratch: ScratchSpace) -> DataFrame:
    def deduplicate_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_records(batches):
            block = WordBlock.from_row(row)
            query_indices, terms, _ = _postings(
                parent_indices(block.lengths), block.words
            )
            lengths = np.bincount(query_indices, minlength=len(block.lengths))
            payload = {
                "vocabulary": row["vocabulary"],
                "terms": compress_ints(terms),
                "lengths": compress_ints(lengths),
            }
            header = {"block": row["block"], "n_terms": len(terms), "ids": row[ID]}
            yield pa.RecordBatch.from_pylist([header | payload])

    # Materialize between the two steps so they need one Python worker per core instead of two.
    blocks = scratch.store(build_word_blocks(queries, _BLOCK_BYTES, _BLOCK_QUERIES))
    return scratch.store(
        blocks.mapInArrow(
            deduplicate_terms, f"block long, n_terms long, {_QUERIES_SCHEMA}"
        )
    )


def _iter_query_chunks(
    blocks: DataFrame, max_bytes: int, k: int, scratch: ScratchSpace
) -> Iterator[_QueryChunk]:
    """Batch the queries and collect one chunk at a time. Size estimates include the results."""
    block_bytes = _TERM_BYTES * F.col("n_terms") + 16 * (k + 1) * F.size("ids").cast(
        "long"
    )
    sizes = sorted(blocks.select(block_bytes, "block").collect())
    if not sizes:
        return
    n_chunks = min(-(-sum(size for size, _ in sizes) // max(max_bytes, 1)), len(sizes))
    # Assign blocks round-robin in size order, so chunk sizes differ by at most one block.
    assignments = [(block, i % n_chunks) for i, (_, block) in enumerate(sizes)]
    assignments_df = create_local_dataframe(
        blocks.sparkSession, assignments, "block long, portion int"
    )
    partitioned = blocks.join(F.broadcast(assignments_df), "block").repartitionById(
        n_chunks, "portion"
    )
    batches = partitioned.groupBy("portion").applyInArrow(
        _batch_similar_queries, f"{_QUERIES_SCHEMA}, portion long"
    )
    stored = scratch.store(batches, "portion")
    for chunk_id in range(n_chunks):
        yield _QueryChunk(
            [
                row.asDict()
                for row in stored.filter(F.col("portion") == chunk_id).collect()
            ]
        )


def _batch_similar_queries(blocks: pa.Table) -> pa.Table:
    """Regroup a chunk into batches of queries with similar terms."""
    vocabularies = [
        decompress_ints(compressed.as_py(), np.uint64)
        for compressed in blocks["vocabulary"]
    ]
    vocabulary = np.sort(np.concatenate(vocabularies))
    vocabulary = vocabulary[is_run_start(vocabulary)]
    id_maps = (
        np.searchsorted(vocabulary, block_vocab).astype(np.int32)
        for block_vocab in vocabularies
    )
    terms = np.concatenate(
        [
            id_map[decompress_ints(compressed.as_py())]
            for id_map, compressed in zip(id_maps, blocks["terms"])
        ]
    )
    lengths = np.concatenate(
        [decompress_ints(compressed.as_py()) for compressed in blocks["lengths"]]
    )
    ids = blocks["ids"].combine_chunks().flatten().to_numpy()
    terms_by_query = to_list_array(terms, lengths_to_offsets(lengths))

    cluster_ids = cluster_queries(terms, lengths)
    rows = []
    order = np.lexsort((lengths, cluster_ids))
    for cluster in np.split(
        order, np.flatnonzero(is_run_start(cluster_ids[order]))[1:]
    ):
        for batch in np.array_split(cluster, -(-len(cluster) // _BATCH_QUERIES)):
            batch_terms = terms_by_query.take(batch).flatten().to_numpy()
            is_used = np.zeros(len(vocabulary), bool)
            is_used[batch_terms] = True
            row = {
                "ids": ids[batch],
                "vocabulary": compress_ints(vocabulary[is_used]),
                "terms": compress_ints(
                    (np.cumsum(is_used, dtype=np.int32) - 1)[batch_terms]
                ),
                "lengths": compress_ints(lengths[batch]),
                "portion": blocks["portion"][0].as_py(),
            }
            rows.append(row)
    return pa.Table.from_pylist(rows)


def _score_thresholds(hits: DataFrame, k: int) -> dict[int, np.ndarray]:
    """Return the k-th highest score by batch and slot, or 0 if there are fewer than k hits."""
    min_scores = hits.groupBy("batch", "slot").agg(
        F.min("score"), F.count("*").alias("found")
    )
    thresholds = defaultdict(lambda: np.zeros(_BATCH_QUERIES))
    for batch, slot, score, _ in min_scores.filter(F.col("found") == k).collect():
        thresholds[batch][slot] = score
    return thresholds


def _search_shards(
    shards: DataFrame,
    scoring: _ScoringParams,
    chunk_broadcast: Broadcast,
    thresholds: dict[int, np.ndarray],
    k: int,
) -> DataFrame:
    def search_partition(
        shard_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chunk_broadcast.value.rows
        batches = chunk_broadcast.value.batches
        collectors = [
            TopK(k, thresholds[batch_id][: len(row["ids"])])
            for batch_id, row in enumerate(rows)
        ]
        for shard in map(scoring.open, iter_records(shard_batches)):
            for batch, top_k in zip(batches, collectors):
                shard.search(batch, top_k)
        for batch_id, (row, top_k) in enumerate(zip(rows, collectors)):
            slots, positions = np.nonzero(top_k.scores)
            yield pa.record_batch(
                {
                    "batch": np.full(len(slots), batch_id, np.int32),
                    "slot": slots.astype(np.int32),
                    "query_id": np.array(row["ids"], np.int64)[slots],
                    "doc_id": top_k.ids[slots, positions],
                    "score": top_k.scores[slots, positions],
                }
            )

    return shards.mapInArrow(search_partition, _HITS_SCHEMA)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("batch", "slot").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
