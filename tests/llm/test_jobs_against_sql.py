"""Tests that compare corpus jobs with their equivalent SQL queries in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from statloom.llm import jobs, jobs_sql
from tests.llm.corpora import edge_case_rows
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.language_model_scores, jobs_sql.LANGUAGE_MODEL_SCORES),
        (jobs.similar_documents, jobs_sql.SIMILAR_DOCUMENTS),
        (jobs.similar_document_links, jobs_sql.SIMILAR_DOCUMENT_LINKS),
        (jobs.best_matches, jobs_sql.BEST_MATCHES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql_on_sample_and_edge_cases(
    spark, tmp_path, sample_documents, job, statement
):
    texts = [text for _, text in edge_case_rows()] + [
        row["text"] for row in sample_documents
    ]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = pa.table(connection.register("documents", documents).sql(statement))
    actual = job(spark, str(tmp_path)).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
