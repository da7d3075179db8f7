"""End-to-end pipeline tests on the sample corpus with injected documents and on edge-case tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statloom.llm import jobs
from statloom.llm.corpus import SCHEMAS, read_table
from statloom.workspace import store
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, replace_random_words, edge_case_rows
from tests.support import make_df


def _make_documents(spark, rows):
    docs = make_corpus(spark, rows, "lang", "source")
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def test_each_stage_processes_previous_stage_output(spark, data_dir, sample_documents):
    texts = [
        row["text"]
        for row in sample_documents
        if re.fullmatch(r"[A-Za-z.,\s]+", row["text"])
    ]
    word_lists = [
        words[::-1] for words in map(str.split, texts) if len(set(words)) > 300
    ]
    text_a, text_b, text_c = (" ".join(words[:300]) for words in word_lists[:3])
    # Synthetic documents to inject into the corpus. The last one simulates symbol spam.
    injected = {
        10_001: text_a,
        10_002: text_a,
        10_003: replace_random_words(text_a, 0, 2),
        10_004: f"{text_b} {text_a[200:700]}",
        10_005: text_c.replace(" ", "### "),
    }
    docs = read_table(spark, data_dir, "documents").union(
        _make_documents(
            spark, [(doc_id, text, "en", "src0") for doc_id, text in injected.items()]
        )
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir))
        outputs.append(docs.orderBy("doc_id").collect())
    filtered, deduped, span_deduped, mixed, encoded = outputs

    assert {row.doc_id for row in filtered} & injected.keys() == {
        10_001,
        10_002,
        10_003,
        10_004,
    }
    min_ids = {
        min_id
        for _, min_id, _ in brute_force.similarity_clusters(
            [row[:2] for row in filtered]
        )
    }
    assert deduped == [row for row in filtered if row.doc_id in min_ids]
    assert min_ids & injected.keys() == {10_001, 10_004}

    expected = []
    for row, spans in zip(
        deduped, brute_force.removed_spans([row.text for row in deduped], 100)
    ):
        segments = brute_force.segments_outside_spans(row.text, spans)
        text = "".join(segment.decode(errors="ignore") for segment in segments)
        expected.append((row.doc_id, text, row.lang, row.source, len(text)))
    assert span_deduped == [row for row in expected if row[1]]
    assert [row.text.strip() for row in span_deduped[-2:]] == [text_a, text_b]

    assert set(mixed) < set(span_deduped) and max(Counter(mixed).values()) == 2
    size_before, size_after = (
        sum(len(row.text.split()) for row in rows) for rows in (span_deduped, mixed)
    )
    assert size_after == pytest.approx(1.5 * size_before, rel=0.03)

    encode = brute_force.tiktoken_encoder(
        jobs.resolve_tokenizer_path(jobs.ENCODING_RANKS)
    )
    assert [row.token_ids for row in encoded] == [encode(row.text) for row in mixed]
    assert all(row.decodes_to_text for row in encoded)


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    _make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = (
        [(None, 1, 0), (100, 1, None), (100, 1, None), (101, None, None)]
        if rows
        else []
    )
    make_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(result) == bool(rows)
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) > 0 for row in result
    )
