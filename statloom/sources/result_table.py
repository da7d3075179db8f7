"""A Parquet table with one current row per key, for frequently updated results."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.operators.joins import join_on_keys
from statloom.operators.prepare import create_local_dataframe
from statloom.workspace import hadoop_path

_VERSION = "__version"


class _Commit(NamedTuple):
    """A folder containing the result of versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


class ResultTable:
    """A single-writer table with atomic updates, backed by plain Parquet folders.

    Each write goes to a new folder and is committed by Spark's ``_SUCCESS`` marker, so failed
    writes are never read and nothing is overwritten or deleted. An upsert writes only the changed
    rows. To limit the number of active folders, every 16th write compacts the previous 15, every
    256th the previous 255, and so on; ``merge_every`` sets this compaction factor.

    For each key, the current row is the one with the highest ``newest_by``, by default the last one
    written. Writes are idempotent, so replaying a micro-batch does not change the result.

    The folder listing is cached, and the writer updates its cache on each commit. Read-only
    instances must call ``refresh`` to see later commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        newest_by: str = _VERSION,
        merge_every: int = 16,
    ):
        if merge_every < 2:
            raise ValueError(f"A merge needs at least two writes, not {merge_every}.")
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, {_VERSION} bigint"
        self._keys = keys
        self._newest_by = newest_by
        self._merge_every = merge_every
        self._known: list[_Commit] | None = None

    def refresh(self) -> None:
        """Invalidate the cached folder listing."""
        self._known = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_writes())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on a subset of the keys.

        Filters on the result's key columns are pushed down to the file scan.
        """
        commits = self._live_writes()
        df = self._rows_of(commits)
        if matching is not None:
            df = join_on_keys(df, matching.distinct(), matching.columns, "semi")
        return (self._newest(df) if len(commits) > 1 else df).drop(_VERSION)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        version = _next_version(self._live_writes())
        self._write(self._stamped(df, version), 0, version)

    def upsert(self, df: DataFrame) -> None:
        """Update or insert the rows of ``df``, which must have at most one row per key."""
        commits = self._live_writes()
        version, span = _next_version(commits), 1
        while (version + 1) % (span * self._merge_every) == 0:
            span *= self._merge_every
        df = self._stamped(df, version)
        if to_compact := [commit for commit in commits if commit.last > version - span]:
            df = self._newest(self._rows_of(to_compact).unionByName(df))
        self._write(df, to_compact[0].first if to_compact else version, version)

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for use by a retention policy."""
        commits = self._writes()
        return [
            commit.path
            for commit in sorted(set(commits) - set(_active_commits(commits)))
        ]

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        versioned_df = df.withColumn(_VERSION, F.lit(version))
        fields = StructType.fromDDL(self._schema)
        return versioned_df.select(
            *[F.col(field.name).cast(field.dataType) for field in fields]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        latest_values = [
            F.max_by(name, self._newest_by).alias(name) for name in value_columns
        ]
        return df.groupBy(*self._keys).agg(*latest_values).select(*df.columns)

    def _rows_of(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *[commit.path for commit in commits]
        )

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        # Sorting by the leading key lets filters on it skip entire Parquet pages and row groups.
        writer = (df.sortWithinPartitions(self._keys[0]) if self._keys else df).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        commit = _Commit(
            first, last, f"{self._folder}/{first}-{last}-{uuid.uuid4().hex}"
        )
        previous_commits = self._live_writes()
        try:
            writer.parquet(commit.path)
        except BaseException:
            # The write may still have committed, so invalidate the cached listing.
            self.refresh()
            raise
        self._known = _active_commits([*previous_commits, commit])

    def _live_writes(self) -> list[_Commit]:
        if self._known is None:
            self._known = _active_commits(self._writes())
        return self._known

    def _writes(self) -> list[_Commit]:
        file_system, marker_glob = hadoop_path(
            self._spark, f"{self._folder}/*/_SUCCESS"
        )
        markers = file_system.globStatus(marker_glob)
        names = [marker.getPath().getParent().getName() for marker in markers or []]
        return [
            _Commit(*map(int, name.split("-")[:2]), f"{self._folder}/{name}")
            for name in names
        ]


def _active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits not superseded by a later commit, oldest first."""
    active = []
    for commit in sorted(commits, key=lambda commit: commit.last):
        active = [
            *(earlier for earlier in active if earlier.last < commit.first),
            commit,
        ]
    return active


def _next_version(commits: Sequence[_Commit]) -> int:
    return max((commit.last + 1 for commit in commits), default=0)
