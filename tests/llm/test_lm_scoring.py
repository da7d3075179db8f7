"""Tests for Stupid Backoff scoring and its n-gram count tables."""

import math

import pytest

from statloom.llm import jobs
from statloom.llm.lm_scoring import with_lm_scores
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, edge_case_rows, random_text


def test_score_matches_hand_computed_value(spark):
    rows = [(1, "A b c x"), (2, "a b d"), (3, "a b c b c")]
    [row] = with_lm_scores(make_corpus(spark, rows)).filter("doc_id = 1").collect()
    # The other documents have 8 words: P(a) = 2/8, P(b|a) = 2/2, P(c|a b) = 1/2, and x is unknown.
    score = 2 / 8 * 2 / 2 * 1 / 2 * 0.4**3 / 8
    assert row[2:] == (
        4,
        1,
        pytest.approx(math.log(score)),
        pytest.approx(score**-0.25),
    )


@pytest.mark.parametrize(("order", "backoff"), [(1, 0.4), (3, 0.4), (5, 0.7)])
def test_edge_cases_match_brute_force(spark, as_if_large, order, backoff):
    input_rows = edge_case_rows() + [
        (200 + n, random_text(n, n, vocabulary=9)) for n in range(40)
    ]
    rows = with_lm_scores(make_corpus(spark, input_rows), order, backoff).collect()
    assert len(rows) == len(input_rows)
    expected = brute_force.backoff_scores([row.text for row in rows], order, backoff)
    for row, (n_unknown, log_score) in zip(rows, expected):
        assert (row.n_words, row.n_unknown) == (
            len(brute_force.words(row.text)),
            n_unknown,
        )
        assert row.log_score == pytest.approx(log_score)
        assert (row.perplexity is None) == (row.n_words == 0)


def test_job_matches_brute_force(spark, data_dir, sample_documents):
    expected = brute_force.backoff_scores(
        [row["text"] for row in sample_documents], 3, 0.4
    )
    rows_by_id = {
        row.doc_id: row for row in jobs.language_model_scores(spark, data_dir).collect()
    }
    scores = [rows_by_id[row["doc_id"]].log_score for row in sample_documents]
    assert scores == pytest.approx([log_score for _, log_score in expected])
