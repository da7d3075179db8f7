"""Tests for BM25 top-k search against exhaustive scoring."""

import numpy as np
import pytest

from statloom.llm import bm25, jobs
from statloom.llm.block_max_wand import BLOCK_DOCS, QueryBatch, Shard, TopK
from statloom.llm.scratch import scratch_space
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, edge_case_rows, random_text


def _assert_same_hits(result, expected):
    actual, expected = (
        sorted(hits, key=lambda hit: str(hit[:4])) for hits in (result, expected)
    )
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx([hit[3] for hit in expected])


def test_pruning_skips_most_blocks_and_returns_exact_top_k():
    rng = np.random.default_rng(0)
    n_docs = 100 * BLOCK_DOCS
    term_probs = np.array([0.9, 0.5, 0.2, 0.002])[:, None]
    impacts = (
        (rng.random((4, n_docs)) < term_probs)
        * rng.random((4, n_docs))
        * -np.log(term_probs)
    )
    terms, docs = np.nonzero(impacts)
    vocabulary = np.arange(4, dtype=np.uint64)
    shard = Shard(
        np.arange(n_docs), vocabulary, np.bincount(terms), docs, impacts[terms, docs]
    )
    top_k = TopK(3, np.zeros(1))
    shard.search(QueryBatch(vocabulary, np.arange(4), np.array([4])), top_k)
    assert top_k.ids[0].tolist() == np.argsort(-impacts.sum(axis=0))[:3].tolist()
    assert shard.blocks_read <= 10


def _search_and_verify(impacts, query_mask, k):
    """Build a shard from a term-document impact matrix, assert its top-k is exact and return it."""
    (terms, docs), vocabulary = np.nonzero(impacts), np.arange(
        len(impacts), dtype=np.uint64
    )
    doc_freqs = np.bincount(terms, minlength=len(impacts))
    shard = Shard(
        np.arange(impacts.shape[1]), vocabulary, doc_freqs, docs, impacts[terms, docs]
    )
    top_k = TopK(k, np.zeros(len(query_mask)))
    shard.search(
        QueryBatch(vocabulary, np.nonzero(query_mask)[1], query_mask.sum(axis=1)), top_k
    )
    scores = query_mask @ impacts
    expected = np.argsort(-scores, kind="stable")[:, :k]
    assert (top_k.scores == np.take_along_axis(scores, expected, axis=1)).all()
    assert (top_k.ids == expected)[top_k.scores > 0].all()
    return shard


@pytest.mark.parametrize(("n_queries", "k"), [(3, 5), (700, 10), (300, 200)])
def test_common_and_rare_term_scores_sum_exactly_and_duplicates_tie(n_queries, k):
    rng = np.random.default_rng(1)
    term_probs = 4 / np.arange(5, 1505)
    term_mask = rng.random((1500, 600)) < term_probs[:, None]
    impacts = term_mask * rng.integers(1, 2**30, term_mask.shape)
    impacts[:, ::3] = impacts[:, :1]
    query_mask = rng.random((n_queries, 1500)) < term_probs
    query_mask[0], query_mask[1], query_mask[2] = True, False, impacts[:, 0] > 0
    _search_and_verify(impacts / 2**28, query_mask, k)


def test_other_language_documents_are_clustered_into_pruned_blocks():
    rng = np.random.default_rng(2)
    impacts = np.zeros((40, 8 * BLOCK_DOCS))
    impacts[:20, ::8] = rng.integers(1, 99, (20, BLOCK_DOCS))
    impacts[20:] = impacts[0] == 0
    query_mask = np.arange(40) < rng.integers(1, 21, (50, 1))
    assert _search_and_verify(impacts, query_mask, 10).blocks_read == len(query_mask)


def test_queries_are_batched_by_language(spark):
    # Two synthetic languages with 30 words each.
    texts = [
        [f"{'ab'[n % 2]}{word}" for word in range(30) if word != n % 29]
        for n in range(3000)
    ]
    queries = make_corpus(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    with scratch_space(spark) as scratch:
        [chunk] = bm25._iter_query_chunks(
            bm25._build_query_blocks(queries, scratch), 1 << 25, 10, scratch
        )
    batches = sorted(sorted(row["ids"]) for row in chunk.rows)
    assert batches == [list(range(0, 3000, 2)), list(range(1, 3000, 2))]


def test_chunked_queries_are_each_processed_once(spark):
    rows = [(n, random_text(n, 20)) for n in range(24)] + [(24, None)]
    docs = make_corpus(spark, rows)
    hits = bm25.search(docs, docs.repartition(3), 2, broadcast_bytes=1).collect()
    _assert_same_hits(hits, brute_force.bm25_top_k(rows, rows, 2))


@pytest.mark.parametrize(
    ("k", "sizes"), [(10, {}), (3, {"shard_bytes": 600, "broadcast_bytes": 9000})]
)
def test_edge_cases_and_ties_match_brute_force(spark, k, sizes):
    rows = edge_case_rows() + [
        (500 - n, random_text(n % 90, 3 + n % 90)) for n in range(300)
    ]
    rows += [(600 + n, "tied words") for n in range(15)]
    queries = [*edge_case_rows(), (1, "TIED"), (2, "never seen"), *rows[40:200:9]]
    hits = bm25.search(
        make_corpus(spark, rows), make_corpus(spark, queries), k, **sizes
    ).collect()
    _assert_same_hits(hits, brute_force.bm25_top_k(rows, queries, k))


def test_returns_no_hits_without_documents_words_or_queries(spark):
    valid_df, null_text_df, empty_df = (
        make_corpus(spark, rows) for rows in ([(1, "a")], [(1, None)], [])
    )
    for docs, queries in (
        (empty_df, valid_df),
        (null_text_df, valid_df),
        (valid_df, empty_df),
    ):
        hits = bm25.search(docs, queries)
        assert (
            hits.columns == ["query_id", "rank", "doc_id", "score"] and hits.isEmpty()
        )


def test_job_matches_brute_force(spark, data_dir, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    expected = brute_force.bm25_top_k(
        rows, [row for row in rows if row[0] % 20 == 0], 10
    )
    _assert_same_hits(jobs.best_matches(spark, data_dir).collect(), expected)
