"""Contract tests for corpus operators and stages: empty input, column passthrough, native plans."""

import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statloom.llm import bm25, jobs
from statloom.llm.bpe import with_decoded_bytes, with_token_ids
from statloom.llm.jaccard_join import with_similar_groups
from statloom.llm.language_id import train_language_model, with_languages
from statloom.llm.lm_scoring import with_lm_scores
from statloom.llm.mixing import with_copies
from statloom.llm.quality import fit_quality_model, mark_trusted, with_quality
from statloom.llm.scratch import scratch_space
from statloom.llm.substring_dedup import with_repeats
from statloom.llm.token_counts import with_token_counts
from statloom.llm.url_filter import with_url_verdicts
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    random_text,
    with_conflicting_columns,
)


def _round_trip(docs):
    ranks_file = jobs.resolve_tokenizer_path(jobs.ENCODING_RANKS)
    return with_decoded_bytes(with_token_ids(docs, ranks_file), ranks_file)


# Operators keyed by one of their output columns.
OPERATORS = {
    "kept_bytes": with_repeats,
    "decoded": _round_trip,
    "copies": lambda docs: with_copies(docs, **jobs.MIX_CONFIG),
    "log_score": with_lm_scores,
    "lang_pred": lambda docs: with_languages(docs, train_language_model(docs, steps=2)),
    "n_shingles": with_similar_groups,
    "n_tokens": lambda docs: with_token_counts(
        docs, jobs.resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    ),
    "kept": lambda docs: with_quality(
        docs, fit_quality_model(mark_trusted(docs, docs))
    ),
    "verdict": lambda docs: with_url_verdicts(docs, jobs.SITE_RULES, {}),
}

_ROWS = [
    (n, random_text(n % 3, 60), "en", "web", "http://example.net/") for n in range(5)
]
_ROWS.append((None,) * 5)


def _make_documents(spark, rows):
    docs = make_corpus(spark, rows, "lang", "source", "url")
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_extra_columns_and_overwrites_existing_output(spark, added):
    docs = with_conflicting_columns(_make_documents(spark, _ROWS)).withColumn(
        added, F.lit("old")
    )
    result = OPERATORS[added](docs)
    rows = result.collect()
    assert result.columns[: len(docs.columns)] == docs.columns
    assert len(set(result.columns)) == len(result.columns) and len(rows) == len(_ROWS)
    assert all(row[added] not in ("old", None) for row in rows)
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["empty", "all_null"])
@pytest.mark.parametrize("added", OPERATORS)
def test_handles_empty_and_all_null_input(spark, added, rows):
    results = OPERATORS[added](_make_documents(spark, rows)).collect()
    assert len(results) == len(rows) and all(row[added] is not None for row in results)


def test_search_ignores_extra_columns(spark):
    docs = with_conflicting_columns(_make_documents(spark, _ROWS)).withColumn(
        "score", F.lit("old")
    )
    hits = bm25.search(docs, docs, k=1).select("query_id", "doc_id").collect()
    assert sorted(hits) == [(n, n % 3) for n in range(5)]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_preserves_input_schema(spark, data_dir, stage):
    docs = with_conflicting_columns(_make_documents(spark, _ROWS * 2))
    result = stage(spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(result.collect())


@pytest.mark.parametrize("added", ["copies", "kept"])
def test_mixing_and_quality_rules_use_no_python_udfs(spark, added, capsys):
    OPERATORS[added](_make_documents(spark, _ROWS)).explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_scratch_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_space(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        scratch_dir = scratch.folder.removeprefix("file:")
        assert os.listdir(scratch_dir)
        raise ZeroDivisionError
    assert not os.path.exists(scratch_dir) and os.path.exists(
        os.path.dirname(scratch_dir)
    )
