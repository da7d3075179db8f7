"""Incrementally updated hypothesis tests and confidence intervals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statloom.functions import mergeable
from statloom.operators.bootstrap import percentile_intervals
from statloom.operators.contingency import independence_test, sum_cells
from statloom.operators.prepare import drop_missing, create_local_dataframe
from statloom.operators.resampling import bootstrap_distribution
from statloom.sources.result_table import ResultTable
from statloom.streaming.base import StreamJob
from statloom.workspace import checkpoint


class AgeGenderIndependence(StreamJob):
    """Maintain an age band by gender contingency table and chi-squared test per tax year.

    ``gender_columns`` maps each gender to its count column. Each micro-batch recomputes the test
    only for the years whose cells changed.
    """

    _CELLS = "tax_year int, age_band string, gender string, observed bigint"
    _TESTS = (
        "tax_year int, total bigint, statistic double, dof bigint, p_value double, "
        "reject_h0 boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, gender_columns: Mapping[str, str]
    ):
        super().__init__(spark, folder)
        self._genders = gender_columns
        cell_keys = ["tax_year", "age_band", "gender"]
        self.cells = ResultTable(spark, f"{folder}/cells", self._CELLS, cell_keys)
        self._tests = ResultTable(spark, f"{folder}/tests", self._TESTS, ["tax_year"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        counts = drop_missing(stream, ["tax_year", "age_band"])
        cells = sum_cells(counts, "age_band", "gender", self._genders, ["tax_year"])
        return cells.writeStream.outputMode("update").foreachBatch(self._refresh)

    def _refresh(self, batch: DataFrame, _: int) -> None:
        updated_cells = checkpoint(batch)
        self.cells.upsert(updated_cells)
        contingency_tables = self.cells.read(matching=updated_cells.select("tax_year"))
        self._tests.upsert(
            independence_test(contingency_tables, "age_band", "gender", ["tax_year"])
        )

    def result(self) -> DataFrame:
        return self._tests.read()


class BootstrapMean(StreamJob):
    """Publish a bootstrap confidence interval for a column's mean after every micro-batch.

    The state is one weighted sum and size per resample, so it does not grow with the stream.
    ``row_key`` identifies a row and determines its resampling weights.
    """

    _SCHEMA = "n bigint, mean double, ci_lower double, ci_upper double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        column: str,
        row_key: str,
        replicates: int = 1000,
        tail: float = 0.025,
        seed: int = 0,
    ):
        super().__init__(spark, folder)
        self._column = column
        self._tail = tail
        self._draws = {"replicates": replicates, "seed": seed, "row_key": [row_key]}
        self._interval = ResultTable(spark, f"{folder}/interval", self._SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        means = bootstrap_distribution(
            stream, [self._column], {"mean": mergeable.mean}, **self._draws
        )
        return means.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, means: DataFrame, _: int) -> None:
        interval = percentile_intervals(means, tail=self._tail)
        self._interval.replace(interval.withColumnRenamed("estimate", "mean"))

    def result(self) -> DataFrame:
        if self._interval.exists():
            return self._interval.read()
        return create_local_dataframe(self.spark, [(0, None, None, None)], self._SCHEMA)
