"""Streaming aggregation jobs over store reports.

Each job is a stateful aggregation in update mode, so a micro-batch writes only the changed rows.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from statloom.functions.mergeable import share_below
from statloom.operators.frequency import probability_mass, value_counts
from statloom.operators.prepare import (
    drop_missing,
    filter_finite_rows,
    cast_and_drop_invalid,
)
from statloom.operators.summary import summary_statistics
from statloom.sources.result_table import ResultTable
from statloom.streaming.base import StreamJob

_SECONDS_PER_DAY = 86400


class RunningAggregate(StreamJob):
    """Base class for jobs that upsert a running aggregation into a table with one row per key."""

    def __init__(self, spark: SparkSession, base_dir: str, schema: str, key: str):
        super().__init__(spark, base_dir)
        self._table = ResultTable(spark, f"{base_dir}/result", schema, [key])

    @abstractmethod
    def aggregate(self, reports: DataFrame) -> DataFrame:
        """Aggregate the reports. Batch and streaming inputs must give the same result."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        stream_writer = self.aggregate(stream).writeStream.outputMode("update")
        return stream_writer.foreachBatch(
            lambda batch_df, _: self._table.upsert(batch_df)
        )

    def result(self) -> DataFrame:
        return self._table.read()


class StoreMoments(RunningAggregate):
    """Track the count, mean, sample variance, quadratic mean, min and max of sales per store."""

    _FIGURES = ("mean", "var_samp", "quadratic_mean", "min_value", "max_value")

    def __init__(self, spark: SparkSession, base_dir: str):
        stats_ddl = ", ".join(f"{name} double" for name in self._FIGURES)
        super().__init__(
            spark, base_dir, f"store_id bigint, n bigint, {stats_ddl}", "store_id"
        )

    def aggregate(self, reports: DataFrame) -> DataFrame:
        sales = filter_finite_rows(drop_missing(reports, ["store_id"]), "sales_amount")
        return summary_statistics(
            sales, "sales_amount", ["n", *self._FIGURES], ["store_id"]
        )


class DailySales(RunningAggregate):
    """Track mean sales and the fraction of sales strictly below ``limit`` per business day.

    Late-arriving reports update the row for their sale date. ``late_rows`` counts reports received
    at least ``late_after_days`` calendar days (UTC) after that date.
    """

    _SCHEMA = (
        "sale_date date, n bigint, mean double, share_below double, late_rows bigint"
    )

    def __init__(
        self, spark: SparkSession, base_dir: str, limit: float, late_after_days: int = 2
    ):
        super().__init__(spark, base_dir, self._SCHEMA, "sale_date")
        self._limit = limit
        self._late_after_days = late_after_days

    def aggregate(self, reports: DataFrame) -> DataFrame:
        valid_reports = cast_and_drop_invalid(reports, {"sale_date": "date"})
        # Use epoch days so the delay does not depend on the session time zone.
        delay = F.floor(F.unix_seconds("received_at") / _SECONDS_PER_DAY) - F.unix_date(
            "sale_date"
        )
        return (
            filter_finite_rows(valid_reports, "sales_amount")
            .groupBy("sale_date")
            .agg(
                F.count("*").alias("n"),
                F.avg("sales_amount").alias("mean"),
                share_below("sales_amount", F.lit(self._limit)).alias("share_below"),
                F.count_if(delay >= self._late_after_days).alias("late_rows"),
            )
        )


class CustomerFrequencies(RunningAggregate):
    """Track the frequency table of customer counts, including probabilities and the mode.

    Only frequencies are persisted. Probabilities are derived on read because every new report
    changes all of them.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(
            spark, base_dir, "customer_count int, frequency bigint", "customer_count"
        )

    def aggregate(self, reports: DataFrame) -> DataFrame:
        return value_counts(drop_missing(reports, ["customer_count"]), "customer_count")

    def result(self) -> DataFrame:
        return probability_mass(super().result(), "customer_count")
