"""Per-store statistics, updated incrementally from batches of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.moments import (
    MOMENTS_TYPE,
    finalize_moments,
    merge_moments,
    partial_moments,
)
from statloom.operators.joins import lookup_join
from statloom.operators.prepare import drop_missing, filter_finite_rows
from statloom.sources.exports import parse_valid_sales
from statloom.sources.result_table import ResultTable
from statloom.workspace import checkpoint

_SCHEMA = (
    f"store_id bigint, file_name string, new_values bigint, moments {MOMENTS_TYPE}"
)


class StoredMoments:
    """A state table of partial sales aggregates per store.

    The table holds one row per store and one row per merged file. Both are updated in a single
    write, so each file is merged exactly once even if a run fails partway through.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ResultTable(spark, path, _SCHEMA, ["store_id", "file_name"])

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from historical reports, unless it already exists."""
        if not self._table.exists():
            sales = filter_finite_rows(
                drop_missing(history, ["store_id"]), "sales_amount"
            )
            stores = sales.groupBy("store_id").agg(
                partial_moments("sales_amount").alias("moments")
            )
            default_columns = {"file_name": F.lit(None), "new_values": F.lit(0)}
            self._table.replace(stores.withColumns(default_columns))

    def merge(self, lines: DataFrame) -> None:
        """Merge the lines of complete export files, skipping files that were already merged."""
        state = self._table.read()
        merged_files = drop_missing(state, ["file_name"]).select(
            "file_name", F.lit(True).alias("merged")
        )
        files = checkpoint(
            lines.groupBy("file_name").count().join(merged_files, "file_name", "left")
        )
        is_new = F.col("merged").isNull()
        new_moments = (
            parse_valid_sales(
                lookup_join(lines, files, ["file_name"], "count").filter(is_new)
            )
            .groupBy("store_id")
            .agg(partial_moments("sales_amount").alias("added"))
        )
        updates = new_moments.join(
            drop_missing(state, ["store_id"]), "store_id", "left"
        ).select(
            "store_id",
            (F.zeroifnull("new_values") + F.col("added.n")).alias("new_values"),
            merge_moments(F.col("moments"), F.col("added")).alias("moments"),
        )
        self._table.upsert(
            updates.unionByName(files.filter(is_new), allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        """Return per-store statistics. ``new_values`` is the part of ``n`` added by merges."""
        return drop_missing(self._table.read(), ["store_id"]).select(
            "store_id",
            F.col("moments.n"),
            "new_values",
            *finalize_moments(F.col("moments")),
        )
