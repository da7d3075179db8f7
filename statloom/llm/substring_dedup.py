"""Exact deduplication of long substrings using blockwise suffix sorting.

A window is the first ``min_bytes`` of a suffix. A single suffix array would be many times larger
than the corpus, so suffixes are first grouped into segments and partitioned by window anchor:

1. Count anchors. A window with a unique anchor cannot be a duplicate and is not shuffled.
2. Extract the remaining segments. Only the earliest of identical segments is kept, so duplicates
   add no load. Skewed anchors with too many distinct segments are split using longer anchors.
3. Each task sorts all suffixes of its anchors blockwise with a difference cover, and emits the
   earliest suffix of each run that shares a window.
4. Extracted windows that were not emitted as first occurrences are the duplicates.

Hashes are only used for partitioning. Windows are compared for equality by their bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.anchors import SEGMENTS_TYPE, find_segments
from statloom.llm.arrays import (
    slice_by_size,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_lengths,
    is_run_start,
    rebatch_texts,
)
from statloom.llm.corpus import (
    KEY,
    ROW,
    join_results_to_rows,
    select_with_key,
    let,
    unpack_rows,
)
from statloom.llm.scratch import ScratchSpace, checkpoint_result, scratch_space
from statloom.llm.suffix_sort import is_first_occurrence
from statloom.session import task_count

_BATCH_BYTES = 1 << 20
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def with_repeats(
    docs: DataFrame, min_bytes: int = 100, max_anchor_bytes: int = 1 << 17
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 bytes of the text outside those spans.

    A byte is removed if it is part of a substring of ``min_bytes`` that also starts earlier, either
    in a document with a smaller id or in the same document. Substrings may overlap, never cross
    documents, and are matched against the original input. Spans are the maximal removed ranges, in
    order, with a 0-based ``start`` and an exclusive ``stop``. ``max_anchor_bytes`` roughly limits
    the segment bytes that must be co-located in one task; it does not affect the result.

    Nothing is removed from NULL, empty or short texts. NULL ids sort last, different texts with the
    same id are ordered by hash, and rows with the same id and text are treated as one document.
    """
    rows = _rows_with_spans(docs, min_bytes, max_anchor_bytes)
    kept_bytes = F.coalesce(
        _text_without_spans(whole_characters=False), F.lit("")
    ).cast("binary")
    return unpack_rows(rows, removed_spans=F.col("spans"), kept_bytes=kept_bytes)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_anchor_bytes: int = 1 << 17
) -> DataFrame:
    """Remove the duplicate spans found by ``with_repeats`` from ``text``.

    Partially covered characters are also removed, so the text stays valid UTF-8. Documents that
    become empty are dropped. Documents without spans, including NULL and empty ones, are unchanged.
    """
    rows = _rows_with_spans(docs, min_bytes, max_anchor_bytes)
    is_unchanged = F.size("spans") == 0
    text = F.when(is_unchanged, F.col(ROW)["text"]).otherwise(
        _text_without_spans(whole_characters=True)
    )
    deduplicated = rows.select(ROW, "spans", F.explode(F.array(text)).alias("text"))
    return unpack_rows(
        deduplicated.filter(is_unchanged | (F.col("text") != "")), text=F.col("text")
    )


def _rows_with_spans(
    docs: DataFrame, min_bytes: int, max_anchor_bytes: int
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError(f"A repeat has at least one byte, not {min_bytes}.")
    shortest_length, *longer_lengths = _anchor_lengths(min_bytes)
    texts = select_with_key(
        docs, F.lit(0).alias("start"), F.col("text").cast("binary").alias("bytes")
    )
    with scratch_space(docs.sparkSession) as scratch:
        candidates = _find_candidate_segments(
            _with_segments(texts, min_bytes, shortest_length), scratch
        )
        segments = scratch.store(
            _extract_distinct_segments(texts.join(candidates, list(KEY)), min_bytes)
        )
        unskewed_dfs = []
        for anchor_bytes in longer_lengths:
            sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
            skewed_anchors = scratch.store(
                sizes.filter(F.col("size") > max_anchor_bytes).select("anchor")
            )
            if skewed_anchors.isEmpty():
                break
            unskewed_dfs.append(segments.join(skewed_anchors, "anchor", "anti"))
            skewed_segments = segments.join(skewed_anchors, "anchor", "semi")
            resegmented = _with_segments(skewed_segments, min_bytes, anchor_bytes)
            segments = scratch.store(_extract_distinct_segments(resegmented, min_bytes))
        first_windows = _find_first_windows(
            reduce(DataFrame.unionByName, unskewed_dfs, segments), min_bytes
        )
        joined = candidates.join(first_windows, list(KEY), "left")
        spans = checkpoint_result(
            joined.select(*KEY, _removed_spans(min_bytes).alias("spans"))
        )
    return join_results_to_rows(docs, spans).withColumn(
        "spans", _spans_or_empty("spans")
    )


def _anchor_lengths(min_bytes: int) -> list[int]:
    """Return anchor lengths from a third of a window up to the full window.

    At full length, equal anchors imply equal windows.
    """
    slacks = [min_bytes * 2 // 3]
    while slacks[-1]:
        slacks.append(slacks[-1] // 3)
    return [min_bytes - slack for slack in slacks]


def _with_segments(texts: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    @F.arrow_udf(SEGMENTS_TYPE)
    def segment_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_texts(arrays, _BATCH_BYTES):
            yield find_segments(batch, min_bytes, anchor_bytes)

    return texts.withColumn("segments", segment_texts("bytes"))


def _find_candidate_segments(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """For each document, collect the segments whose anchor occurs more than once in the corpus."""
    with scratch_space(texts.sparkSession) as count_scratch:
        segments = count_scratch.store(
            texts.select(*KEY, F.inline_outer("segments"))
        ).dropna()
        occurrences = F.sum(F.col("recurs").cast("int") + 1).alias("occurrences")
        repeated_anchors = (
            segments.groupBy("anchor").agg(occurrences).filter(F.col("occurrences") > 1)
        )
        candidates = segments.join(
            count_scratch.store(repeated_anchors.select("anchor")), "anchor", "semi"
        )
        doc_segments = F.collect_set(F.struct("start", "stop", "anchor"))
        return scratch.store(
            candidates.groupBy(*KEY).agg(doc_segments.alias("segments"))
        )


def _extract_distinct_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Extract the listed segments and deduplicate them by content, keeping the earliest."""

    def extract_segments(data: Column) -> Column:
        def extract_segment(segment: Column) -> Column:
            size = segment["stop"] - segment["start"] + (min_bytes - 1)
            return F.struct(
                segment["anchor"].alias("anchor"),
                (F.col("start") + segment["start"]).alias("start"),
                F.substr(data, segment["start"] + 1, size).alias("bytes"),
            )

        return F.transform("segments", extract_segment)

    segments = texts.select(*KEY, F.inline(let(F.col("bytes"), extract_segments)))
    earliest = segments.groupBy("anchor", "bytes").agg(
        F.min(F.struct(*KEY, "start")).alias("first")
    )
    return earliest.select(
        "anchor", "first.*", "bytes", F.length("bytes").alias("size")
    )


def _find_first_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """For each document, collect the runs of windows that are first occurrences in the corpus."""

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_anchor(batches):
            # Sort so that the smallest position in the block is the earliest in the corpus.
            block = block.sort_by([(name, "ascending") for name in (*KEY, "start")])
            text, offsets = flatten_bytes(block["bytes"])
            window_counts = np.diff(offsets) - (min_bytes - 1)
            is_first = is_first_occurrence(
                text, concat_ranges(offsets[:-1], window_counts), min_bytes
            )
            segment_ids = parent_indices(window_counts)
            run_starts = is_run_start(segment_ids, is_first)
            starts = concat_ranges(block["start"].to_numpy(), window_counts)[
                run_starts & is_first
            ]
            stops = starts + run_lengths(run_starts)[is_first[run_starts]]
            runs = block.select(KEY).take(segment_ids[run_starts & is_first])
            runs = runs.append_column("start", pa.array(starts, pa.int32()))
            yield from runs.append_column(
                "stop", pa.array(stops, pa.int32())
            ).to_batches()

    partitioned = segments.drop("size").repartition(
        task_count(segments.sparkSession), "anchor"
    )
    schema = ", ".join([*(f"{name} long" for name in KEY), "start int", "stop int"])
    runs = partitioned.sortWithinPartitions("anchor").mapInArrow(sort_suffixes, schema)
    return runs.groupBy(*KEY).agg(
        F.collect_list(F.struct("start", "stop")).alias("firsts")
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by anchor into bounded-size blocks without splitting any anchor."""
    pending_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
        offsets = lengths_to_offsets(
            run_lengths(is_run_start(rows["anchor"].to_numpy()))
        )
        sizes = np.diff(
            lengths_to_offsets(pc.binary_length(rows["bytes"]).to_numpy())[offsets]
        )
        chunks = slice_by_size(sizes, _BATCH_BYTES)
        *complete_blocks, last_block = (
            rows[offsets[chunk.start] : offsets[chunk.stop]] for chunk in chunks
        )
        yield from complete_blocks
        pending_batches = last_block.to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _spans_or_empty(name: str) -> Column:
    return F.coalesce(name, F.array().cast(_SPANS_TYPE))


def _zip_spans(starts: Column, stops: Column) -> Column:
    return F.zip_with(
        starts, stops, lambda a, b: F.struct(a.alias("start"), b.alias("stop"))
    )


def _removed_spans(min_bytes: int) -> Column:
    """Return the byte spans covered by windows that are in ``segments`` but not in ``firsts``."""
    candidates = F.col("segments")
    first_windows = _spans_or_empty("firsts")
    overhang = min_bytes - 1
    # First-occurrence runs lie within candidate runs, so pairing sorted endpoints gives the gaps.
    gaps = _zip_spans(
        F.sort_array(F.concat(candidates["start"], first_windows["stop"])),
        F.sort_array(F.concat(candidates["stop"], first_windows["start"])),
    )

    def merge_runs(runs: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(left["stop"] + overhang < right["start"], F.lit(True))

        opening_runs = F.filter(runs, lambda run, i: has_gap(F.get(runs, i - 1), run))
        closing_runs = F.filter(runs, lambda run, i: has_gap(run, F.get(runs, i + 1)))
        return _zip_spans(
            opening_runs["start"],
            F.transform(closing_runs, lambda run: run["stop"] + overhang),
        )

    return let(F.filter(gaps, lambda gap: gap["start"] < gap["stop"]), merge_runs)


def _text_without_spans(whole_characters: bool) -> Column:
    """Return the text outside the spans. It may be invalid UTF-8 without ``whole_characters``."""

    def remove_spans(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, direction: int) -> Column:
            def is_char_boundary(position: Column) -> Column:
                return ~F.substr(data, position + 1, F.lit(1)).between(b"\x80", b"\xbf")

            boundaries = F.filter(
                F.sequence(offset, offset + 3 * direction), is_char_boundary
            )
            return F.coalesce(F.get(boundaries, 0), offset)

        def extract_substring(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = align_to_char_boundary(start, 1)
                stop = align_to_char_boundary(stop, -1)
            return F.substr(data, start + 1, stop - start).cast("string")

        starts = F.array_prepend(F.col("spans")["stop"], 0)
        stops = F.array_append(F.col("spans")["start"], F.length(data))
        return F.array_join(F.zip_with(starts, stops, extract_substring), "")

    return let(F.col(ROW)["text"].cast("binary"), remove_spans)
