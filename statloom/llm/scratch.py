"""Temporary storage for intermediate tables, deleted when they are no longer needed.

Tables are written to shared storage, so losing an executor only affects the running step. Once a
step's table is written, its shuffle files are no longer needed and Spark is set to clean them up.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statloom.session import temporary_settings
from statloom.workspace import checkpoint, hadoop_path, new_scratch_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ScratchSpace:
    """A directory for the intermediate tables of one operator run."""

    folder: str

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to a new Parquet table and return a DataFrame that reads from it."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a new scratch directory and delete it on exit.

    Results needed after the block must be materialized with ``checkpoint_result``.
    """
    folder = new_scratch_path(spark, "scratch")
    try:
        yield ScratchSpace(folder)
    finally:
        file_system, path = hadoop_path(spark, folder)
        file_system.delete(path, True)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that it no longer depends on scratch tables or shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # The setting is read when a DataFrame is created, so select("*") creates a new one.
        return checkpoint(df.select("*"))
