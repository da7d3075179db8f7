"""Streaming results do not depend on arrival order, micro-batch boundaries or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from statloom.plans import exports_sql, streams, streams_sql
from statloom.plans.income import GENDER_COUNT_COLUMNS
from statloom.session import temporary_settings
from statloom.sources.result_table import ResultTable
from statloom.sources.tables import read_table, stream_table
from statloom.streaming.exports import ExportIngest, OutlierAlerts
from statloom.streaming.inference import AgeGenderIndependence
from statloom.streaming.stored_moments import StoredMoments
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    run_sql,
    collect_tuples,
)

STREAMED_TABLES = {
    streams.stream_export_ingest: "store_export_lines",
    streams.stream_outlier_alerts: "store_export_lines",
    streams.stream_store_moments: "store_days",
    streams.stream_daily_cdf: "store_days",
    streams.stream_customer_pmf: "store_days",
    streams.stream_independence_tests: "income_counts",
    streams.stream_index_correlation: "stock_quotes",
    streams.stream_bootstrap_mean: "skewed_samples",
}


def write_incremental_files(data_dir, table_name, files):
    """Write the other edge-case tables, then add one file of ``table_name`` before each yield."""
    tables = odd_tables.generate_tables()
    streamed_rows = tables.pop(table_name)
    Path(f"{data_dir}/{table_name}.parquet").mkdir(parents=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    for file_index in range(files):
        part = make_arrow_table(table_name, streamed_rows[file_index::files])
        pq.write_table(part, f"{data_dir}/{table_name}.parquet/{file_index}.parquet")
        yield str(data_dir)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_restarted_job_matches_single_batch_result(spark, odd_dir, tmp_path, job):
    for data_dir in write_incremental_files(
        tmp_path / "data", STREAMED_TABLES[job], files=3
    ):
        job(spark, data_dir, str(tmp_path / "state"))
    assert_same_rows(job(spark, data_dir, str(tmp_path / "state")), job(spark, odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_customer_pmf,
        streams.stream_independence_tests,
        streams.stream_index_correlation,
    ],
)
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    original_upsert = ResultTable.upsert
    state_dir = str(tmp_path / "state")

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise OSError("a failure made up for the test")

    file_arrivals = write_incremental_files(
        tmp_path / "data", STREAMED_TABLES[job], files=2
    )
    job(spark, next(file_arrivals), state_dir)
    data_dir = next(file_arrivals)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(ResultTable, "upsert", upsert_then_fail)
        job(spark, data_dir, state_dir)
    assert_same_rows(job(spark, data_dir, state_dir), job(spark, odd_dir))


def test_running_query_processes_new_files(spark, odd_dir, tmp_path):
    file_arrivals = write_incremental_files(tmp_path / "data", "income_counts", files=3)
    job = AgeGenderIndependence(spark, str(tmp_path / "state"), GENDER_COUNT_COLUMNS)
    query = job.start(
        stream_table(spark, next(file_arrivals), "income_counts", max_files=1)
    )
    try:
        query.processAllAvailable()
        for _ in file_arrivals:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(), run_sql(odd_dir, streams_sql.STREAM_INDEPENDENCE_TESTS)
    )


def test_every_line_is_accepted_or_quarantined_unchanged(spark, odd_dir, tmp_path):
    job = ExportIngest(spark, str(tmp_path))
    accepted_df = job.catch_up(stream_table(spark, odd_dir, "store_export_lines"))
    lines_df = read_table(spark, odd_dir, "store_export_lines")
    assert_same_rows(
        job.set_aside(), lines_df.join(accepted_df, ["file_name", "line_no"], "anti")
    )


def test_outlier_thresholds_stay_fixed_when_history_changes(spark, odd_dir, tmp_path):
    original_df = read_table(spark, odd_dir, "store_days")
    history_dfs = original_df, original_df.withColumn("sales_amount", F.lit(1.0))
    for data_dir, history_df in zip(
        write_incremental_files(tmp_path / "data", "store_export_lines", 2), history_dfs
    ):
        job = OutlierAlerts(spark, str(tmp_path / "state"), history_df)
        alerts_df = job.catch_up(stream_table(spark, data_dir, "store_export_lines"))
    assert_same_rows(alerts_df, run_sql(odd_dir, streams_sql.STREAM_OUTLIER_ALERTS))


def test_late_data_handling_is_independent_of_session_time_zone(spark, odd_dir):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        cdf_rows = collect_tuples(streams.stream_daily_cdf(spark, odd_dir))
    assert_same_rows(cdf_rows, run_sql(odd_dir, streams_sql.STREAM_DAILY_CDF))


def test_stored_moments_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "store_export_lines")
    history_df = read_table(spark, odd_dir, "store_days")
    for files in ["may.csv"], ["may.csv", "april.csv"], None, None:
        moments = StoredMoments(spark, str(tmp_path))
        moments.start_from(history_df)
        moments.merge(
            lines_df.filter(F.col("file_name").isin(files)) if files else lines_df
        )
        history_df = history_df.filter(
            F.raise_error("the history was read again").isNull()
        )
    assert_same_rows(
        moments.result(), run_sql(odd_dir, exports_sql.MERGE_STORE_MOMENTS)
    )


class TestResultTable:
    SCHEMA = "k string, sent int, v string"

    def test_compaction_preserves_upserts(self, spark, tmp_path):
        table = ResultTable(spark, str(tmp_path), self.SCHEMA, ["k"], merge_every=2)
        assert not table.exists() and collect_tuples(table.read()) == []
        expected = {}
        for i, key in enumerate(["a", None, "a", "b", None, "c", "a"]):
            expected[key] = (key, i, None if i == 6 else "v")
            table.upsert(make_df(spark, [expected[key]], self.SCHEMA))
            assert_same_rows(table.read(), list(expected.values()))
        superseded = {Path(folder).name[:3] for folder in table.superseded_folders()}
        assert {path.name[:3] for path in tmp_path.iterdir()} - superseded == {
            "0-3",
            "4-5",
            "6-6",
        }

    def test_upsert_ignores_late_arriving_older_versions(self, spark, tmp_path):
        table = ResultTable(
            spark, str(tmp_path), self.SCHEMA, ["k"], "sent", merge_every=3
        )
        for row in (
            ("a", 5, "new"),
            ("a", 4, "old"),
            ("a", 3, "older"),
            ("b", 1, "other"),
        ):
            table.upsert(make_df(spark, [row], self.SCHEMA))
        assert collect_tuples(
            table.read(matching=make_df(spark, [("a",)], "k string"))
        ) == [("a", 5, "new")]

    def test_failed_write_is_not_visible_to_reads(self, spark, tmp_path):
        table = ResultTable(spark, str(tmp_path), self.SCHEMA, ["k"])
        df = make_df(spark, [("a", 1, "first")], self.SCHEMA)
        table.replace(df)
        with pytest.raises(Exception, match="made up"):
            table.replace(df.repartition(2).withColumn("v", F.raise_error("made up")))
        assert collect_tuples(table.read()) == [("a", 1, "first")]

    def test_writer_caches_directory_listing(self, spark, tmp_path, monkeypatch):
        writer, reader = (
            ResultTable(spark, str(tmp_path), self.SCHEMA, ["k"]) for _ in range(2)
        )
        assert not writer.exists() and not reader.exists()
        with monkeypatch.context() as patched:
            patched.setattr("statloom.sources.result_table.hadoop_path", None)
            for i in range(3):
                writer.upsert(make_df(spark, [("a", i, "v")], self.SCHEMA))
            assert collect_tuples(writer.read()) == [("a", 2, "v")]
        reader.refresh()
        assert collect_tuples(reader.read()) == [("a", 2, "v")]
