"""Tests for base quality counts, the log-likelihood ratio, and filtering of held-out documents."""

import math
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.llm import jobs
from statloom.llm.corpus import read_table
from statloom.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_quality_model,
    mark_trusted,
    with_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, edge_case_rows, random_text


def _assert_base_counts(row, text):
    expected = brute_force.quality_counts(text)
    actual = (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )
    assert actual == expected
    assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


def test_only_base_rules_apply_without_trusted_documents(spark):
    phrase = "a b c d e"
    filler = [f"u{n}" for n in range(40)]
    texts = [
        "one\none\n \n \none\r\none\n\n#*$%&|<>",
        "a a a a a a",
        " ".join([phrase, *filler, phrase]),
        " ".join([phrase, *filler[1:], phrase]),
        *(random_text(n, 5 * n, vocabulary=4) for n in range(20)),
    ]
    docs = make_corpus(spark, [*edge_case_rows(), *enumerate(texts)])
    rows = with_quality(
        docs, fit_quality_model(mark_trusted(docs, make_corpus(spark, [])))
    ).collect()
    assert len(rows) == docs.count()
    for row in rows:
        _assert_base_counts(row, row.text)
        assert row.kept == (not row.base_failed)
        assert row.log_ratio == (0 if row.n_words else None)


def test_log_ratio_matches_unhashed_reference(spark):
    def extract_ngrams(text):
        punctuation = re.escape(string.punctuation)
        tokens = re.findall(rf"[^\s{punctuation}]+|[{punctuation}]+", text)
        return brute_force.ngrams(tokens, 1) + brute_force.ngrams(tokens, 2)

    texts = [
        "the cat sat. the dog sat.",
        "the dog ran, the cat ran.",
        "cat!!! dog!!! buy!!!",
    ]
    raw, trusted = (
        Counter(g for text in corpus for g in extract_ngrams(text))
        for corpus in (texts, texts[:2])
    )
    ratios = {
        g: (trusted[g] + 0.5) / (raw[g] * trusted.total() / raw.total() + 0.5)
        for g in raw
    }
    expected = [
        np.mean([math.log(ratios[g]) for g in extract_ngrams(text)]) for text in texts
    ]

    docs = make_corpus(spark, enumerate(texts))
    rules = QualityRules(min_words=1, prior=0.5)
    model = fit_quality_model(mark_trusted(docs, docs.filter("doc_id < 2")), rules)
    rows = with_quality(docs, model).orderBy("doc_id").collect()
    assert [row.log_ratio for row in rows] == pytest.approx(expected)
    assert [row.kept for row in rows] == [True, True, False]
    assert sorted(drop_low_quality(docs, model).collect()) == list(enumerate(texts[:2]))


def test_mark_trusted_preserves_rows_and_caps_trusted_count(spark):
    docs = make_corpus(spark, [(None, "x"), *((n, "x") for n in range(20))])
    marked_rows = mark_trusted(docs, docs.union(docs).dropna(), max_trusted=7).collect()
    assert len(marked_rows) == 21 and sum(bool(row.trusted) for row in marked_rows) == 7


def test_model_classifies_held_out_documents_by_quality(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 2 == 0
    scored_df = with_quality(
        docs, jobs.fit_quality_model_from_labels(docs, labels.filter(~is_holdout))
    )
    holdout_df = scored_df.filter("NOT base_failed").join(
        labels.filter(is_holdout), "doc_id"
    )
    keep_rates = dict(
        holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_document_quality_job_counts_match_brute_force(
    spark, data_dir, sample_documents
):
    rows_by_id = {
        row.doc_id: row for row in jobs.document_quality(spark, data_dir).collect()
    }
    for document in sample_documents:
        row = rows_by_id[document["doc_id"]]
        _assert_base_counts(row, document["text"])
        assert not (row.kept and row.base_failed)
