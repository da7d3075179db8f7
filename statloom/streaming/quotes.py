"""Streaming jobs for stock quotes and their revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from statloom.functions.aggregates import mask_incomplete_pair
from statloom.functions.numbers import finite
from statloom.operators import correlation
from statloom.operators.series import get_latest_records
from statloom.sources.result_table import ResultTable
from statloom.streaming.base import StreamJob
from statloom.workspace import checkpoint

_MONTH_KEY = ("month", "symbol")
_DAY_KEY = (*_MONTH_KEY, "quote_date")

_PRICES_SCHEMA = (
    "month int, symbol string, quote_date date, adj_close double, fetched_at timestamp"
)
_MONTHLY_PARTIALS_SCHEMA = (
    f"month int, symbol string, partial {correlation.PARTIAL_CORRELATION_TYPE}"
)
_FIGURES = "symbol string, n bigint, pearson double, covar_samp double"


class IndexCorrelation(StreamJob):
    """Maintain the latest price per symbol and date, and each symbol's correlation with the index.

    The most recently fetched quote is kept regardless of arrival order. A revision retracts an
    earlier value, which running sums cannot do exactly, so partial aggregates are stored per symbol
    and month. Each micro-batch recomputes only the affected months, then merges the monthly
    partials of the affected symbols.
    """

    def __init__(self, spark: SparkSession, folder: str, index: DataFrame):
        super().__init__(spark, folder)
        self._index = index.select(
            "quote_date", finite("adj_close").alias("index_price")
        )
        self.prices = ResultTable(
            spark, f"{folder}/prices", _PRICES_SCHEMA, _DAY_KEY, newest_by="fetched_at"
        )
        self._months = ResultTable(
            spark, f"{folder}/months", _MONTHLY_PARTIALS_SCHEMA, _MONTH_KEY
        )
        self._figures = ResultTable(spark, f"{folder}/figures", _FIGURES, ["symbol"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        quotes = stream.withColumn(
            "month", F.year("quote_date") * 100 + F.month("quote_date")
        )
        prices = quotes.select(*_DAY_KEY, "adj_close", "fetched_at")
        return prices.writeStream.foreachBatch(self._refresh)

    def _refresh(self, batch: DataFrame, _: int) -> None:
        self.prices.upsert(
            get_latest_records(
                batch, _DAY_KEY, "fetched_at", ["adj_close", "fetched_at"]
            )
        )

        # The number of distinct months is small, so they are safe to collect to the driver.
        affected_keys = checkpoint(batch.select(*_MONTH_KEY).distinct())
        months = [
            row.month for row in affected_keys.select("month").distinct().collect()
        ]
        prices = self.prices.read(matching=affected_keys).filter(
            F.col("month").isin(months)
        )
        joined_prices = prices.join(self._index, "quote_date", "left")
        partial_agg = correlation.partial_correlation_aggregate(
            *mask_incomplete_pair("index_price", finite("adj_close"))
        )
        self._months.upsert(
            joined_prices.groupBy(*_MONTH_KEY).agg(partial_agg.alias("partial"))
        )

        partials = self._months.read(matching=affected_keys.select("symbol"))
        self._figures.upsert(
            correlation.merge_correlation_partials(partials, "partial", ["symbol"])
        )

    def result(self) -> DataFrame:
        return self._figures.read()
