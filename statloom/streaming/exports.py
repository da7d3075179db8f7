"""Streaming jobs for store export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from statloom.operators.outliers import (
    FENCES,
    compute_exact_fences,
    is_outlier,
    with_fences,
)
from statloom.sources.exports import is_valid_line, parse_lines, parse_valid_sales
from statloom.sources.result_table import ResultTable
from statloom.streaming.base import StreamJob

_LINE_KEY = ("file_name", "line_no")


class ExportIngest(StreamJob):
    """Append valid lines to a typed table and quarantine all other lines unchanged.

    Lines are routed to the ``lines/outcome=accepted`` and ``lines/outcome=set_aside`` partitions of
    a single file sink, so each line is parsed once and committed to exactly one partition.
    """

    _TYPED = ("store_id", "sale_date", "sales_amount", "customer_count")
    _SCHEMA = (
        "file_name string, line_no bigint, store_id bigint, sale_date string, "
        "sales_amount double, customer_count int, line_text string, outcome string"
    )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_valid = F.col("usable")
        lines = parse_lines(stream, self._TYPED).withColumn("usable", is_valid_line())
        routed_lines = lines.select(
            *_LINE_KEY,
            *[F.when(is_valid, F.col(name)).alias(name) for name in self._TYPED],
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
            F.when(is_valid, "accepted").otherwise("set_aside").alias("outcome"),
        )
        sink = routed_lines.writeStream.format("parquet").option(
            "path", f"{self.folder}/lines"
        )
        return sink.partitionBy("outcome")

    def result(self) -> DataFrame:
        return self._lines("accepted").select(*_LINE_KEY, *self._TYPED)

    def set_aside(self) -> DataFrame:
        """Return the quarantined lines: headers, blank lines and invalid records."""
        return self._lines("set_aside").select(*_LINE_KEY, "line_text")

    def _lines(self, outcome: str) -> DataFrame:
        lines = self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/lines")
        return lines.filter(F.col("outcome") == outcome)


class OutlierAlerts(StreamJob):
    """Append an alert for each line with sales outside its store's historical outlier fences.

    The fences are computed and persisted on the first run, so a restart reuses them even if the
    history has grown. Stores with no history produce no alerts.
    """

    _FENCES = "store_id bigint, n bigint, lower_fence double, upper_fence double"
    _ALERTS = (
        "file_name string, line_no bigint, store_id bigint, sales_amount double, "
        "lower_fence double, upper_fence double"
    )

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self._history = history.filter(F.col("store_id").isNotNull())
        self._fences = ResultTable(
            spark, f"{folder}/fences", self._FENCES, ["store_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self._fences.exists():
            self._fences.replace(
                compute_exact_fences(self._history, "sales_amount", ["store_id"])
            )
        alerts = (
            with_fences(parse_valid_sales(stream), self._fences.read(), ["store_id"])
            .filter(is_outlier("sales_amount"))
            .select(*_LINE_KEY, "store_id", "sales_amount", *FENCES)
        )
        return alerts.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._ALERTS).parquet(f"{self.folder}/alerts")
