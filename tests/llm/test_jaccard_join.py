"""Tests for the Jaccard join and its underlying blocked matrix product and connected components."""

import random

import numpy as np
import pytest

from statloom.llm import jobs
from statloom.llm.arrays import mix_hashes
from statloom.llm.blocked_product import BlockedProduct
from statloom.llm.components import find_connected_components
from statloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    with_similar_groups,
)
from statloom.llm.overlap_tiles import count_overlaps
from statloom.llm.scratch import scratch_space
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.support import make_df


def _near_duplicate_rows():
    """Generate a large cluster, a chain with disjoint endpoints, and texts sharing a passage."""
    base_text = random_text(1, 100)
    chain_words = random_text(2, 400, vocabulary=10**6).split()
    texts = [replace_random_words(base_text, n, n % 4) for n in range(60)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 320, 8)]
    texts += [
        f"{random_text(3, 40)} {random_text(n, n % 12, vocabulary=10**6)}"
        for n in range(30)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize(
    "sides", [(slice(0, 90), slice(0, 90)), (slice(0, 30), slice(30, 90))]
)
def test_count_overlaps_returns_pairwise_intersection_sizes(sides):
    rng = random.Random(0)
    sets = [
        {int(2000 ** rng.random()) for _ in range(rng.randint(1, 80))}
        for _ in range(90)
    ]
    hashes = mix_hashes(
        np.array([item for item_set in sets for item in item_set], np.uint64)
    )
    overlaps = count_overlaps(hashes, np.array(list(map(len, sets))), *sides)
    assert overlaps.tolist() == [
        [len(a & b) for b in sets[sides[1]]] for a in sets[sides[0]]
    ]


def test_connected_components_of_path_and_star_graphs(spark, either_size):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(500, leaf) for leaf in range(100, 130)]
    with scratch_space(spark) as scratch:
        roots = find_connected_components(
            make_df(spark, edges, "node long, root long"), scratch
        ).collect()
    star_roots = [(n, 100) for n in [*range(101, 130), 500]]
    assert sorted(roots) == [(n, 0) for n in range(1, 60)] + star_roots


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_rows=8, block_entries=600),
        SimilarityConfig(threshold=0.5, shingle_words=2, block_rows=20),
    ],
)
@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_and_link_counts_match_brute_force(
    spark, as_if_large, similarity, count_links
):
    input_rows = edge_case_rows() + _near_duplicate_rows()
    rows = with_similar_groups(
        make_corpus(spark, input_rows), similarity, count_links
    ).collect()
    assert len(rows) == len(input_rows)
    expected = brute_force.similarity_clusters(
        [row[:2] for row in rows],
        round(100 * similarity.threshold),
        similarity.shingle_words,
    )
    assert [row[2:] for row in rows] == [stats[: 2 + count_links] for stats in expected]


def test_finds_links_between_non_adjacent_blocks(spark):
    rng = random.Random(0)
    input_rows = [(n, " ".join(rng.sample("abcdefghijklmnop", 5))) for n in range(90)]
    similarity = SimilarityConfig(threshold=0.6, shingle_words=1, block_rows=5)
    rows = (
        with_similar_groups(make_corpus(spark, input_rows), similarity)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        min_id for _, min_id, _ in brute_force.similarity_clusters(input_rows, 60, 1)
    ]
    assert [row.component_id for row in rows] == expected and 10 < len(
        set(expected)
    ) < 80


def test_large_near_duplicate_cluster_produces_few_tile_rows(spark, monkeypatch):
    original_multiply = BlockedProduct._multiply
    tile_row_counts = []

    def multiply_spy(*args):
        result = original_multiply(*args)
        tile_row_counts.append(result.count())
        return result

    monkeypatch.setattr(BlockedProduct, "_multiply", multiply_spy)
    docs = make_corpus(
        spark,
        [(n, replace_random_words(random_text(1, 150), n, 1)) for n in range(2000)],
    )
    deduped = drop_near_duplicates(docs, SimilarityConfig(block_rows=40)).collect()
    assert [row.doc_id for row in deduped] == [0] and sum(tile_row_counts) < 4 * 2000


def test_handles_skew_from_duplicates_near_duplicates_and_blank_texts(
    spark, as_if_large
):
    texts = (
        [random_text(1, 150)] * 300
        + [replace_random_words(random_text(2, 150), n, 1) for n in range(300)]
        + [" "] * 300
    )
    docs = make_corpus(spark, enumerate(texts))
    rows = with_similar_groups(docs, count_links=True).orderBy("doc_id").collect()
    expected = [(0, 299)] * 300 + [(300, 299)] * 300 + [(n, 0) for n in range(600, 900)]
    assert [(row.component_id, row.n_links) for row in rows] == expected


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    texts = ["a b c d e f g h", "a b c d e f g h i", "k l m n o p q", "k l m n o p q r"]
    texts += ["Ä b", "Ä\tB ", "ä b", "Ä b c", "", ""]
    rows = (
        with_similar_groups(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in rows] == [4, 5, 3, 4, 1, 1, 1, 1, 0, 0]
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(block_rows=4)]
)
def test_deduplication_keeps_min_id_per_cluster(spark, similarity):
    input_rows = _near_duplicate_rows()
    min_ids = {min_id for _, min_id, _ in brute_force.similarity_clusters(input_rows)}
    deduped = drop_near_duplicates(make_corpus(spark, input_rows), similarity).collect()
    assert sorted(deduped) == [row for row in input_rows if row[0] in min_ids]


def test_removes_duplicate_rows_but_keeps_blank_documents(spark):
    rows = [
        (1, "same", "y"),
        (1, "same", "x"),
        (None, "same", "a"),
        (2, "", "b"),
        (3, None, "c"),
    ]
    rows += [(None, "lone", "d"), (None, "lone", "d")]
    deduped = drop_near_duplicates(make_corpus(spark, rows, "source")).collect()
    assert sorted(row.source for row in deduped) == ["b", "c", "d", "x"]


def test_job_matches_brute_force(spark, data_dir, sample_documents):
    rows = sorted((row["doc_id"], row["text"]) for row in sample_documents)
    expected = [
        (row[0], *stats)
        for row, stats in zip(rows, brute_force.similarity_clusters(rows))
    ]
    assert sorted(jobs.similar_document_links(spark, data_dir).collect()) == expected
    clusters = sorted(jobs.similar_documents(spark, data_dir).collect())
    assert clusters == [row[:3] for row in expected]
