"""Base class for streaming jobs, handling state location, startup and checkpoint recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from statloom.session import SHUFFLE_PARTITIONS, task_count, temporary_settings


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and result tables under one shared folder.

    A job recreated with the same folder resumes from the checkpoint. Every sink is transactional
    or idempotent, giving exactly-once semantics. No job sets a watermark: late rows are never
    dropped, and state is stored per key, not per row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the query that writes the input stream to the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Run in the background with a Spark trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query captures the settings at startup, and its state partitions are never coalesced.
        with temporary_settings(
            self.spark, {SHUFFLE_PARTITIONS: str(task_count(self.spark))}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()
