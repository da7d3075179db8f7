"""Corpus-wide n-gram counts, aggregated by hash partition and joined back to the n-grams.

A corpus has about as many distinct n-grams as words, so one Spark row per n-gram would be several
times the size of the text. Both relations therefore use a columnar layout: each row holds the
sorted hashes and counts of one hash partition. N-grams are pre-aggregated within each block, which
prevents frequent n-grams from causing partition skew.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    argsort_hashes,
    iter_records,
    run_lengths,
    is_run_start,
)
from statloom.llm.scratch import ScratchSpace
from statloom.llm.word_blocks import WordBlock
from statloom.session import task_count

_PARTITION_NGRAMS = 1 << 20


class Ngrams(NamedTuple):
    """Hash and document index of each n-gram in a block. Equal n-grams are in document order."""

    hashes: np.ndarray
    docs: np.ndarray


class NgramCounts(NamedTuple):
    """Corpus count, in-document count and first-in-document flag for each n-gram in a block."""

    in_corpus: np.ndarray
    in_document: np.ndarray
    is_first: np.ndarray


def map_with_counts(
    blocks: DataFrame,
    extract_ngrams: Callable[[WordBlock], Ngrams],
    func: Callable[[WordBlock, Ngrams, NgramCounts], pa.Table],
    schema: str,
    *,
    max_ngrams: int,
    passes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Count n-grams across all stored blocks, then apply ``func`` to each block and its counts.

    ``max_ngrams`` is an upper bound on the n-grams in the corpus and sets the number of hash
    partitions. These are processed in ``passes`` batches, so only one batch is shuffled at a time.
    """
    min_partitions = -(-max_ngrams // (_PARTITION_NGRAMS * passes))
    per_pass = max(min_partitions, task_count(blocks.sparkSession))
    pass_results = []
    for pass_index in range(passes):
        partition_range = range(pass_index * per_pass, (pass_index + 1) * per_pass)
        exploded = explode_ngrams(
            blocks, extract_ngrams, passes * per_pass, partition_range
        )
        pass_results.append(
            scratch.store(join_counts(exploded, build_count_table(exploded)))
        )

    def process_block(block_table: pa.Table, totals_table: pa.Table) -> pa.Table:
        block = WordBlock.from_row(block_table.to_pylist()[0])
        ngrams = extract_ngrams(block)
        totals = _binary_to_numpy(totals_table.sort_by("partition")["totals"], np.int64)
        return func(block, ngrams, _expand_counts(ngrams, totals))

    totals_by_block = reduce(DataFrame.union, pass_results).groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(totals_by_block)
        .applyInArrow(process_block, schema)
    )


def explode_ngrams(
    blocks: DataFrame,
    extract_ngrams: Callable[[WordBlock], Ngrams],
    n_partitions: int,
    partition_range: range,
) -> DataFrame:
    """Return each block's distinct n-grams and their counts for the given hash partitions."""
    partition_width = np.uint64((1 << 63) // n_partitions + 1)

    def get_partition_ids(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(1)) // partition_width).view(np.int64)

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_records(batches):
            hashes = extract_ngrams(WordBlock.from_row(row)).hashes
            partition_ids = get_partition_ids(hashes)
            selected = hashes[
                (partition_ids >= partition_range.start)
                & (partition_ids < partition_range.stop)
            ]
            hashes, counts = np.unique(selected, return_counts=True)
            partition_ids = get_partition_ids(hashes)
            offsets = np.append(
                np.flatnonzero(is_run_start(partition_ids)), len(hashes)
            )
            yield pa.record_batch(
                {
                    "partition": partition_ids[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, row["block"]),
                    "ngrams": to_binary_array(hashes, offsets),
                    "counts": to_binary_array(counts.astype(np.int32), offsets),
                }
            )

    return blocks.mapInArrow(
        explode_blocks, "partition long, block long, ngrams binary, counts binary"
    )


def build_count_table(exploded: DataFrame) -> DataFrame:
    """Build one row per hash partition with the total count of each n-gram in multiple blocks."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        hashes = _binary_to_numpy(rows["ngrams"], np.uint64)
        order = np.argsort(hashes, kind="stable")
        is_new_ngram = is_run_start(hashes[order])
        counts = _binary_to_numpy(rows["counts"], np.int32)[order]
        totals = np.add.reduceat(counts, np.flatnonzero(is_new_ngram), dtype=np.int64)
        is_shared = run_lengths(is_new_ngram) > 1
        return pa.table(
            {
                "partition": rows["partition"][:1],
                "ngrams": [hashes[order[is_new_ngram][is_shared]].tobytes()],
                "totals": [totals[is_shared].tobytes()],
            }
        )

    schema = "partition long, ngrams binary, totals binary"
    return exploded.groupBy("partition").applyInArrow(sum_counts, schema)


def join_counts(exploded: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left join n-grams to the count table. Unmatched n-grams fall back to their block's count."""

    def join_partition(rows: pa.Table, partition_counts: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(rows["ngrams"])
        hashes = data.view(np.uint64)
        lookup_hashes = _binary_to_numpy(partition_counts["ngrams"], np.uint64)
        totals = _binary_to_numpy(rows["counts"], np.int32).astype(np.int64)
        if len(lookup_hashes):
            indices = np.searchsorted(lookup_hashes[:-1], hashes)
            is_match = lookup_hashes[indices] == hashes
            totals[is_match] = _binary_to_numpy(partition_counts["totals"], np.int64)[
                indices[is_match]
            ]
        totals_column = to_binary_array(totals, offsets // hashes.itemsize)
        return rows.select(["partition", "block"]).append_column(
            "totals", totals_column
        )

    cogrouped = exploded.groupBy("partition").cogroup(count_table.groupBy("partition"))
    return cogrouped.applyInArrow(
        join_partition, "partition long, block long, totals binary"
    )


def _binary_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return flatten_bytes(column)[0].view(dtype)


def _expand_counts(ngrams: Ngrams, totals: np.ndarray) -> NgramCounts:
    """Expand the hash-ordered totals of a block's distinct n-grams to one entry per occurrence."""
    order = argsort_hashes(ngrams.hashes)
    is_new_ngram = is_run_start(ngrams.hashes[order])
    is_first_in_doc = is_new_ngram | is_run_start(ngrams.docs[order])
    in_doc_counts = run_lengths(is_first_in_doc)
    counts = NgramCounts(
        *(np.empty(len(order), dtype) for dtype in (np.int64, np.int32, bool))
    )
    counts.in_corpus[order] = np.repeat(totals, run_lengths(is_new_ngram))
    counts.in_document[order] = np.repeat(in_doc_counts.astype(np.int32), in_doc_counts)
    counts.is_first[order] = is_first_in_doc
    return counts
