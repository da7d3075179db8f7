"""Session defaults and the settings that operators read from a session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = "spark.statloom.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.statloom.maxGroupRows"
MAX_TASK_ROWS = "spark.statloom.maxTaskRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Any other session also works."""
    builder = SparkSession.builder.appName("statloom").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the task count for work that adaptive query execution cannot size by bytes.

    Uses the session's shuffle partition count if explicitly set. Otherwise, uses one task per
    core in local mode and at least that many on a cluster.
    """
    if configured := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    default = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return cores if is_single_machine(spark) else max(cores, default)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a lookup table is broadcast instead of shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a group that may be processed in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for a task that sorts multiple complete groups."""
    return int(spark.conf.get(MAX_TASK_ROWS, "500000"))
