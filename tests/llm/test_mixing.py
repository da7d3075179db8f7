"""Tests for per-source target sizes and systematic sampling in source mixing."""

import math
from collections import Counter, defaultdict

import pytest

from statloom.llm import jobs
from statloom.llm.mixing import mix_sources, with_copies
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, random_text


def _skewed_rows():
    sources = ["hot"] * 150 + [
        "Zebra",
        "apple",
        "Äpfel",
        "",
        "\U0001f600",
        "\uff5e",
        None,
    ] * 12
    rows = [
        (n, random_text(n, 1 + n * n % 97), source) for n, source in enumerate(sources)
    ]
    return [*rows, (900, None, "hot"), (901, " ", "silent"), (None, "no id", "apple")]


def _assert_valid_mix(rows, weights, total, max_copies):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    if not isinstance(weights, dict):
        sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = {
            source: weights[rank % len(weights)]
            for rank, source in enumerate(sorted_sources)
        }
    targets = brute_force.mix_targets(
        sizes, defaultdict(int, weights), total, max_copies
    )
    for source, source_rows in rows_by_source.items():
        rate = round(targets[source] / (sizes[source] or 1), 9)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.copies in (
                {math.floor(rate), math.ceil(rate)} if row.size else {0}
            )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) + 1e-6
        )


@pytest.mark.parametrize(
    ("weights", "total", "max_copies"),
    [
        ((5, 2, 1), 1.5, 2),
        ((1,), 0.3, 1),
        ((1, 9), 7.0, 3),
        ({"hot": 1, None: 4}, 1.0, 4),
    ],
)
def test_each_source_is_within_one_document_of_target(
    spark, weights, total, max_copies
):
    docs = make_corpus(spark, _skewed_rows(), "source")
    rows = with_copies(docs, weights, total, max_copies).collect()
    assert Counter(row[:3] for row in rows) == Counter(_skewed_rows())
    assert all(row.size == len(brute_force.words(row.text)) for row in rows)
    _assert_valid_mix(rows, weights, total, max_copies)


def test_mix_depends_only_on_rows_and_seed(spark, request):
    docs = make_corpus(spark, _skewed_rows(), "source")
    copies = Counter(
        {row[:3]: row.copies for row in with_copies(docs, **jobs.MIX_CONFIG).collect()}
    )
    request.getfixturevalue("as_if_large")
    assert (
        Counter(
            map(tuple, mix_sources(docs.repartition(7), **jobs.MIX_CONFIG).collect())
        )
        == copies
    )
    assert (
        Counter(map(tuple, mix_sources(docs, **jobs.MIX_CONFIG, seed=1).collect()))
        != copies
    )


def test_duplicate_rows_are_sampled_together(spark):
    rows = [(n // 2, "one two three", "only") for n in range(40)]
    row_counts = Counter(
        mix_sources(make_corpus(spark, rows, "source"), [1], total=1.5).collect()
    )
    assert sorted(row_counts.values()) == [2] * 10 + [4] * 10


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        with_copies(make_corpus(spark, [], "source"), [1, -1])


def test_source_mix_job_meets_targets(spark, data_dir, sample_documents):
    rows = jobs.source_mix(spark, data_dir).collect()
    assert len(rows) == len(sample_documents)
    assert all(row.taken == row.size * row.copies for row in rows)
    _assert_valid_mix(rows, (5, 2, 1), 1.5, 2)
