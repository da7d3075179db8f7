"""Tests for suffix sorting, anchor selection, and substring deduplication."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statloom.llm import jobs
from statloom.llm.anchors import find_segments
from statloom.llm.substring_dedup import remove_repeats, with_repeats
from statloom.llm.suffix_sort import (
    DIFFERENCE_COVER,
    PERIOD,
    SuffixSorter,
    is_first_occurrence,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    edge_case_rows,
    random_text,
)

_runs = st.tuples(
    st.sampled_from([b"\0", b"a", b"ab", b"aab\xff", b"b\0"]), st.integers(1, 90)
)
repetitive_bytes = st.lists(_runs, min_size=1, max_size=8).map(
    lambda runs: b"".join(pattern * count for pattern, count in runs)
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@given(repetitive_bytes, st.integers(1, 3), st.sampled_from([16, 100, 10_000]))
@settings(deadline=None)
def test_concatenated_buckets_equal_suffix_array(data, copies, bucket_size):
    data *= copies
    sorter = SuffixSorter(np.frombuffer(data, np.uint8))
    buckets = list(sorter.buckets(np.arange(len(data)), bucket_size, prefix=100))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(data)), key=lambda pos: data[pos:]
    )


def test_buckets_are_smaller_than_twice_the_target_size():
    data = np.random.default_rng(0).integers(0, 256, 100_000, np.uint8)
    sizes = list(
        map(len, SuffixSorter(data).buckets(np.arange(len(data)), 4096, prefix=100))
    )
    assert max(sizes) < 2 * 4096


@given(repetitive_bytes, st.sampled_from([1, 3, 64, 65, 100]))
@settings(deadline=None)
def test_is_first_occurrence_matches_substring_search(data, length):
    data += b"end" * 34
    positions = np.arange(len(data) - length + 1)
    actual = is_first_occurrence(
        np.frombuffer(data, np.uint8), positions, length, bucket_size=50
    )
    assert actual.tolist() == [
        data.find(data[pos : pos + length]) == pos for pos in positions
    ]


@pytest.mark.parametrize("anchor_bytes", [1, 34, 78, 100])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    anchor_bytes,
):
    texts = [text for _, text in edge_case_rows()]
    anchor_by_window = {}
    for text, segments in zip(
        texts, find_segments(pa.array(texts), 100, anchor_bytes).to_pylist()
    ):
        data = (text or "").encode()
        starts = [
            pos
            for segment in segments
            for pos in range(segment["start"], segment["stop"])
        ]
        assert starts == list(range(len(data) - 99))
        for segment in segments:
            windows = [
                data[pos : pos + 100]
                for pos in range(segment["start"], segment["stop"])
            ]
            anchor = segment["anchor"]
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in windows
            )
            assert segment["recurs"] or len(set(windows)) == len(windows)


def _assert_equals_brute_force(docs, min_bytes, **options):
    rows = (
        with_repeats(docs, min_bytes, **options)
        .withColumn("tie", F.xxhash64("text"))
        .collect()
    )
    rows.sort(key=lambda row: (row.doc_id is None, row.doc_id, row.tie))
    distinct_docs = list(dict.fromkeys((row.doc_id, row.text) for row in rows))
    spans_by_doc = dict(
        zip(
            distinct_docs,
            brute_force.removed_spans([t for _, t in distinct_docs], min_bytes),
        )
    )
    assert len(rows) == docs.count() and any(spans_by_doc.values())
    for row in rows:
        expected = spans_by_doc[row.doc_id, row.text]
        assert list(map(tuple, row.removed_spans)) == expected
        assert row.kept_bytes == b"".join(
            brute_force.segments_outside_spans(row.text, expected)
        )


@pytest.mark.parametrize("min_bytes", [7, 100])
def test_edge_case_rows_match_brute_force(spark, min_bytes):
    _assert_equals_brute_force(make_corpus(spark, edge_case_rows()), min_bytes)


def test_splitting_skewed_anchors_preserves_results(spark, as_if_large):
    line = random_text(1, 14)
    passage = random_text(2, 45)
    texts = [
        f"{random_text(n % 7, 6)} {line} {random_text(n, 9)} {passage} {random_text(-n, 3)}"
        for n in range(30)
    ]
    texts += [replace_random_words(passage, n, 1) for n in range(10)] + [
        "=" * n for n in (99, 100, 101, 400)
    ]
    _assert_equals_brute_force(
        make_corpus(spark, enumerate(texts)), 100, max_anchor_bytes=300
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = random_text(9, 80, vocabulary=10**9)
    rows = [
        (1, text[:60]),
        (2, text[60:160]),
        (3, text[:159]),
        (4, text[60:160]),
        (5, "z" * 101),
    ]
    actual = {
        row.doc_id: row.removed_spans
        for row in with_repeats(make_corpus(spark, rows)).collect()
    }
    assert actual == {1: [], 2: [], 3: [], 4: [(0, 100)], 5: [(1, 101)]}


def test_remove_repeats_keeps_valid_utf8_and_drops_only_emptied_documents(spark):
    shared = random_text(8, 40)
    # On each side of the shared passage, the two letters have one of their two UTF-8 bytes in common.
    rows = [
        (1, f"aĩ{shared}äb"),
        (2, f"cé{shared}öd"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, "e"),
    ]
    actual = dict(remove_repeats(make_corpus(spark, rows)).collect())
    assert actual == {1: rows[0][1], 2: "cd", 4: None, 5: "", 6: "e"}


def test_repeated_strings_job_matches_brute_force(spark, data_dir, sample_documents):
    rows = sorted((row["doc_id"], row["text"]) for row in sample_documents)
    expected = []
    for (doc_id, text), spans in zip(
        rows, brute_force.removed_spans([t for _, t in rows], 100)
    ):
        size = len(text.encode())
        kept_bytes = b"".join(brute_force.segments_outside_spans(text, spans))
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert sorted(jobs.repeated_strings(spark, data_dir).collect()) == expected
