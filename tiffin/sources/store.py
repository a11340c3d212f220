"""Tables stored as plain Parquet, with one directory per commit, partitioned by day or hour::

    <table>/write=0000000007-<query>-<batch>/period=2024013019/*.parquet

Each write is committed by a single rename. The directory name identifies the micro-batch, so replays are idempotent.
Partitions are never overwritten in place: a commit contains an empty ``_replaces-<period>`` marker, and readers skip
that partition's earlier directories. A table supports one writing application at a time and any number of readers.
"""

import math
import threading
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    lit,
    month,
    spark_partition_id,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from tiffin.functions.times import (
    as_utc,
    from_millis,
    hour_of_day,
    instant,
    to_millis,
    utc_date,
)
from tiffin.operators.skew import semi_join
from tiffin.sources.files import COMPRESSION, STAGING_PREFIX, Folder
from tiffin.workspace import materialize

# Partition values (``period``) are yyyyMMdd or yyyyMMddHH. Rows without a timestamp go to this partition.
UNDATED_PARTITION = 0
# How long replaced directories are retained for queries that are still reading them.
READER_GRACE_PERIOD = timedelta(minutes=10)
# Skip the shuffle if a sample of the first rows already averages this many rows per output file.
MIN_ROWS_PER_FILE = 5_000
_MAX_SAMPLED_FILES = 20

MergeFunction = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """Identifies a micro-batch so that a table can skip it on replay."""

    query: str
    number: int


class Table:
    """A table with a declared schema, partitioned on ``time_column`` by day, or by hour if created with ``hourly``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str | None = None,
        hourly: bool = False,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.time_column = time_column
        self._folder = Folder(spark, path)
        self._hourly = (
            self._folder.exists("_hourly") if self._folder.names("write=*") else hourly
        )
        self._lock = threading.RLock()
        self._replaced_at: dict[str, datetime] = {}

    def has(self, batch: Batch | None) -> bool:
        """Return whether a micro-batch has already been committed."""
        return bool(batch and self._folder.names(f"write=*{_batch_suffix(batch)}"))

    def append(
        self, df: DataFrame, batch: Batch | None = None, scanned: bool = False
    ) -> DataFrame:
        """Append rows, idempotently per ``batch``, and return them as stored for use by downstream tables.

        Set ``scanned`` if the rows come from a source or cache with no intermediate shuffle, which makes sampling the
        first rows cheap. If the existing partitioning yields large enough files, the write then skips rebalancing.
        """
        return self.replace((), df, batch, scanned)

    def replace(
        self,
        partitions: Collection[int],
        df: DataFrame,
        batch: Batch | None = None,
        scanned: bool = False,
    ) -> DataFrame:
        """Truncate ``partitions`` and ``append`` the rows in a single commit."""
        with self._lock:
            df = df.select(self.schema.names)
            if self.has(batch):
                return df
            staging_dir = self._folder.new_name(STAGING_PREFIX)
            replaced_dirs = self._live(partitions)
            output_df = df.to(self.schema).withColumn("period", self._period())
            if not (scanned and _meets_min_file_size(output_df)):
                # Rebalance so that each partition's file count depends on its size, not on the number of tasks.
                output_df = output_df.hint("rebalance", "period")
            sorted_df = output_df.sortWithinPartitions(
                "period", *filter(None, [self.time_column])
            )
            sorted_df.write.partitionBy("period").parquet(
                self._folder / staging_dir, compression=COMPRESSION
            )
            for partition in set(replaced_dirs.values()):
                self._folder.mark(f"{staging_dir}/_replaces-{partition}")
            if self._hourly:
                self._folder.mark("_hourly")
            commit_dir = f"write={self.version() + 1:010d}{_batch_suffix(batch)}"
            self._folder.publish(staging_dir, commit_dir)
            self._replaced_at |= dict.fromkeys(
                filter(self._folder.is_own, replaced_dirs), datetime.now(UTC)
            )
            self.remove_replaced(READER_GRACE_PERIOD)
            return self._scan(self._folder.names(f"{commit_dir}/period=*"))

    def delete_until(self, cutoff: datetime) -> None:
        """Delete rows with a timestamp at or before ``cutoff``, rewriting only the partition that contains it."""
        with self._lock:
            is_expired = col(self.time_column) <= instant(cutoff)
            expired_partitions = set(self.periods(end=cutoff)) - {UNDATED_PARTITION}
            boundary_partitions = expired_partitions & set(self.periods(start=cutoff))
            if (
                boundary_partitions
                and self.read(boundary_partitions).where(is_expired).isEmpty()
            ):
                expired_partitions, boundary_partitions = (
                    expired_partitions - boundary_partitions,
                    set(),
                )
            if expired_partitions:
                self._folder.mark(f"_expired_{to_millis(cutoff)}")
                self.replace(
                    expired_partitions,
                    self.read(boundary_partitions).where(~is_expired),
                    scanned=True,
                )

    def expired_until(self) -> datetime | None:
        """Return the latest cutoff at which ``delete_until`` deleted rows, or None."""
        cutoffs = [
            int(name.removeprefix("_expired_"))
            for name in self._folder.names("_expired_*")
        ]
        return from_millis(max(cutoffs)) if cutoffs else None

    def read(
        self, partitions: Collection[int] | None = None, without: Batch | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions`` and excluding the micro-batch ``without``."""
        return self._scan(self._live(partitions, without))

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with a timestamp from ``start`` to ``end`` inclusive, pruning partitions outside that range."""
        return self.read(self.periods(start, end)).where(
            col(self.time_column).between(instant(start), instant(end))
        )

    def version(self) -> int:
        """Return the table version, which is the number of commits so far."""
        return max(
            (
                int(name.removeprefix("write=")[:10])
                for name in self._folder.names("write=*")
            ),
            default=0,
        )

    def periods(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        without: Batch | None = None,
    ) -> list[int]:
        """List the stored partitions that may contain rows with a timestamp from ``start`` to ``end``."""

        def to_partition(timestamp: datetime) -> int:
            return int(
                as_utc(timestamp).strftime("%Y%m%d%H" if self._hourly else "%Y%m%d")
            )

        lower = to_partition(start) if start else -math.inf
        upper = to_partition(end) if end else math.inf
        partitions = set(self._live(without=without).values())
        return sorted(
            partition
            for partition in partitions
            if partition == UNDATED_PARTITION or lower <= partition <= upper
        )

    def periods_of(self, df: DataFrame) -> list[int]:
        """List the distinct partitions that the rows of ``df`` belong to."""
        return sorted(row[0] for row in df.select(self._period()).distinct().collect())

    def remove_replaced(self, grace_period: timedelta = timedelta(0)) -> None:
        """Delete directories written by this instance that were replaced at least ``grace_period`` ago.

        Directories from earlier runs are never deleted; ``obsolete_folders`` lists them.
        """
        with self._lock:
            if not (
                expired_dirs := [
                    name
                    for name, replaced_at in self._replaced_at.items()
                    if replaced_at <= datetime.now(UTC) - grace_period
                ]
            ):
                return
            for name in expired_dirs:
                self._folder.remove_own(name)
                del self._replaced_at[name]
            # Retain an empty commit if its markers supersede existing directories, or if it is its query's latest commit.
            data_entries = self._entries("period=")
            commits = self._folder.names("write=*")
            replaced_by = {
                partition: commit for commit, partition in self._entries("_replaces-")
            }
            retained_commits = {
                commit
                for data_commit, partition in data_entries
                for commit in (data_commit, replaced_by.get(partition))
            }
            retained_commits |= set(
                {
                    commit.partition("-")[2].rpartition("-")[0]: commit
                    for commit in commits
                }.values()
            )
            for commit in filter(self._folder.is_own, set(commits) - retained_commits):
                self._folder.remove_own(commit)

    def obsolete_folders(self) -> list[str]:
        """List data directories that are no longer part of the table and that its owner may delete."""
        with self._lock:
            data_dirs = set(self._folder.names("write=*/period=*"))
            return sorted(self._folder / name for name in data_dirs - set(self._live()))

    def _period(self) -> Column:
        if self.time_column is None:
            return lit(UNDATED_PARTITION)
        # An integer is much cheaper to compute and sort by than a formatted string.
        date = utc_date(self.time_column)
        date_key = (year(date) * 10_000 + month(date) * 100 + day(date)).cast("bigint")
        return coalesce(
            (
                date_key * 100 + hour_of_day(self.time_column)
                if self._hourly
                else date_key
            ),
            lit(UNDATED_PARTITION),
        )

    def _entries(self, prefix: str) -> list[tuple[str, int]]:
        parts = (
            name.split(f"/{prefix}")
            for name in self._folder.names(f"write=*/{prefix}*")
        )
        return [(commit, int(partition)) for commit, partition in parts]

    def _live(
        self, partitions: Collection[int] | None = None, without: Batch | None = None
    ) -> dict[str, int]:
        """Map the current snapshot's data directories to their partitions, ignoring commits made during the listing."""
        if partitions is not None and not partitions:
            return {}
        commits = {
            name
            for name in self._folder.names("write=*")
            if not (without and name.endswith(_batch_suffix(without)))
        }
        replaced_by = {
            partition: commit
            for commit, partition in self._entries("_replaces-")
            if commit in commits
        }
        return {
            f"{commit}/period={partition}": partition
            for commit, partition in self._entries("period=")
            if commit in commits
            and commit >= replaced_by.get(partition, "")
            and (partitions is None or partition in partitions)
        }

    def _scan(self, data_dirs: Collection[str]) -> DataFrame:
        if not data_dirs:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(self._folder / name for name in data_dirs)
        )


class KeyedTable(Table):
    """A copy-on-write table that combines rows with the same ``key`` using ``merge``, so reads are plain scans.

    ``merge`` must be associative and commutative, because it is applied incrementally to rows arriving in any order.
    """

    def __init__(self, *table, key: Sequence[str], merge: MergeFunction) -> None:
        super().__init__(*table)
        self._key = key
        self._merge = merge

    def upsert(
        self,
        updates_df: DataFrame,
        batch: Batch | None = None,
        merge: MergeFunction | None = None,
    ) -> None:
        """Merge rows into the table, rewriting only the partitions that contain matching keys."""
        with self._lock:
            if self.has(batch):
                return
            merge, columns, affected_partitions = (
                merge or self._merge,
                self.schema.names,
                self.periods(),
            )
            updates_df = merge(updates_df.select(columns)).select(columns)
            if affected_partitions:
                updates_df = materialize(updates_df)
                existing_df = self.read(
                    self.periods_of(updates_df)
                    if self.time_column in self._key
                    else None
                )
                hashed_dfs = (
                    df.withColumn("key_hash", xxhash64(*self._key))
                    for df in (existing_df, updates_df)
                )
                affected_partitions = self.periods_of(
                    semi_join(*hashed_dfs, "key_hash")
                )
            self.replace(
                affected_partitions,
                (
                    merge(updates_df.union(self.read(affected_partitions)))
                    if affected_partitions
                    else updates_df
                ),
                batch,
            )


def _meets_min_file_size(df: DataFrame) -> bool:
    """Estimate from the first rows whether writing one file per task and ``period`` yields large enough files."""
    file_keys = df.select(spark_partition_id(), "period").take(
        _MAX_SAMPLED_FILES * MIN_ROWS_PER_FILE
    )
    return len(file_keys) >= len(set(file_keys)) * MIN_ROWS_PER_FILE


def _batch_suffix(batch: Batch | None) -> str:
    return f"-{batch.query}-{batch.number}" if batch else ""
