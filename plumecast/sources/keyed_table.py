"""Upserts by key on Parquet tables partitioned by day.

    spec.json                  schema, key, event-time column and description
    data/<write>/day=<n>/      all rows for one UTC day, as written by one upsert
    commits/<number>.json      commit file mapping each day to its data folder

An upsert rewrites the affected partitions (copy-on-write) and then publishes them with one small
commit file, so a job that fails in between leaves the table unchanged. A read is a plain scan of
the requested days. Files are never modified or deleted. A table supports one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumecast.functions.clock import DAY_S, period_index
from plumecast.storage import JsonLog, Location, dropping_shuffles, materialize

# A 32-day bucket with fewer rows than this uses one folder, to avoid tiny files in small deployments.
SPARSE_ROWS = 100_000
_DAYS_PER_BUCKET = 32
# Clamp partition times to between 1970 and 2100 so bad data cannot create unbounded partitions.
_MAX_PARTITION_S = 4_102_444_800


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partitioning metadata.

    `partition_seconds` is a SQL expression in epoch seconds that determines a row's day partition.
    It must be the same for all versions of a key. If omitted, the table has a single partition.
    """

    schema: str
    key: Sequence[str]
    description: str
    partition_seconds: str | None = None
    event_time: str | None = None


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the data folder for each day, plus job progress markers."""

    number: int = 0
    folders: dict[int, str] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


def epoch_day_range(start_s: int, end_s: int) -> range:
    """Return the inclusive range of epoch days between two timestamps in epoch seconds."""
    return range(start_s // DAY_S, end_s // DAY_S + 1)


class KeyedTable:
    """An existing table with one row per key."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        self._commits = JsonLog(self._root / "commits")
        self.path = self._root.path
        spec_file = self._root / "spec.json"
        if not spec_file.exists():
            raise FileNotFoundError(f"No table at {path}")
        self.spec = TableSpec(**json.loads(spec_file.read()))
        self.schema = StructType.fromDDL(self.spec.schema)

    @classmethod
    def get_or_create(
        cls, spark: SparkSession, path: str, spec: TableSpec
    ) -> "KeyedTable":
        """Return the table at `path`, creating it from `spec` only if it does not exist."""
        spec_file = Location(spark, path) / "spec.json"
        if not spec_file.exists():
            spec_file.create(json.dumps(asdict(spec)).encode())
        return cls(spark, path)

    def head(self) -> Commit:
        """Return the latest commit. Commit 0 is the empty table."""
        entry = self._commits.last() or asdict(Commit())
        folders = {int(day): folder for day, folder in entry["folders"].items()}
        return Commit(entry["number"], folders, entry["marks"])

    def day(self) -> Column:
        """Return the column expression for a row's partition day."""
        seconds = F.expr(self.spec.partition_seconds or "0")
        clamped = F.least(F.greatest(seconds, F.lit(0)), F.lit(_MAX_PARTITION_S))
        return period_index(clamped, DAY_S).cast("int")

    def days(self, after: int = 0) -> list[int]:
        """List non-empty days, optionally only those written after commit number `after`."""
        return [
            day
            for day, folder in self.head().folders.items()
            if _parse_folder_number(folder) > after
        ]

    def days_of(self, df: DataFrame) -> dict[int, int]:
        """Count the rows in `df` by partition day."""
        with dropping_shuffles(df.sparkSession):
            return dict(df.groupBy(self.day()).count().collect())

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the given days."""
        folders = self.head().folders
        if days is None:
            return self._scan(folders.values())
        selected_days = folders.keys() & days
        df = self._scan(map(folders.get, selected_days))
        return (
            df
            if selected_days == folders.keys()
            else df.filter(self.day().isin(selected_days))
        )

    def stage(
        self, df: DataFrame, delete_where: Column | None = None, stored: bool = False
    ) -> Commit:
        """Rewrite the affected partitions with `df` merged in and return an unpublished commit.

        Keys in `df` must be unique and non-null. Rows matching `delete_where` delete their key.
        The input is read several times, so it is materialized first unless it is already `stored`.
        """
        head = self.head()
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        cast_columns = (
            F.col(column.name).cast(column.dataType) for column in self.schema
        )
        with dropping_shuffles(df.sparkSession):
            changes_df = df.select(*cast_columns, is_deleted.alias("_deleted"))
            changes_df = changes_df if stored else materialize(changes_df)
        affected_days = (
            head.folders.keys() & self.days_of(changes_df) if head.folders else ()
        )
        replaced_folders = {head.folders[day] for day in affected_days}
        unchanged_df = self._scan(replaced_folders).join(
            changes_df, list(self.spec.key), "left_anti"
        )
        merged_df = unchanged_df.unionByName(
            changes_df.filter("NOT _deleted").drop("_deleted")
        )

        unchanged_folders = {
            day: folder
            for day, folder in head.folders.items()
            if folder not in replaced_folders
        }
        with dropping_shuffles(self.spark):
            new_folders = self._write(
                merged_df, f"{head.number + 1:010d}-{uuid.uuid4().hex}"
            )
        return Commit(head.number + 1, unchanged_folders | new_folders, head.marks)

    def publish(self, staged: Commit, marks: dict[str, int] | None = None) -> None:
        """Atomically make a staged commit visible to readers and record `marks`.

        Raises `FileExistsError` if another writer has published since the commit was staged.
        """
        if marks or staged.folders != self.head().folders:
            commit = Commit(staged.number, staged.folders, staged.marks | (marks or {}))
            self._commits.append(asdict(commit), commit.number)

    def upsert(
        self, df: DataFrame, delete_where: Column | None = None, stored: bool = False
    ) -> None:
        """Upsert `df`, fully replacing existing rows with matching keys."""
        self.publish(self.stage(df, delete_where, stored))

    def unused_folders(self) -> list[str]:
        """List data folders the latest commit no longer references, for retention cleanup."""
        head, data_dir = self.head(), self._root / "data"
        write_dirs = (
            name
            for name in data_dir.names()
            if _parse_folder_number(name) <= head.number
        )
        folders = {
            f"{name}/{day}" for name in write_dirs for day in (data_dir / name).names()
        }
        return [
            f"{data_dir.path}/{folder}"
            for folder in sorted(folders - {*head.folders.values()})
        ]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if paths := sorted({f"{self.path}/data/{folder}" for folder in folders}):
            return self.spark.read.schema(self.schema).parquet(*paths)
        # limit(0) tells the optimizer the relation is empty, so it can eliminate joins against it.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _write(self, df: DataFrame, name: str) -> dict[int, str]:
        day_counts = self.days_of(df)
        bucket_counts = Counter()
        for day, row_count in day_counts.items():
            bucket_counts[_bucket_start_day(day)] += row_count
        sparse_buckets = [
            bucket
            for bucket, row_count in bucket_counts.items()
            if row_count < SPARSE_ROWS
        ]
        bucket = _bucket_start_day(self.day())
        if day_counts:
            (
                df.withColumn(
                    "day",
                    F.when(bucket.isin(sparse_buckets), bucket).otherwise(self.day()),
                )
                # Rebalance to split skewed day partitions across multiple tasks.
                .hint("rebalance", "day")
                .sortWithinPartitions("day", *self.spec.key)
                .write.partitionBy("day")
                .parquet(f"{self.path}/data/{name}")
            )
        partition_by_day = {
            day: (
                _bucket_start_day(day)
                if _bucket_start_day(day) in sparse_buckets
                else day
            )
            for day in day_counts
        }
        return {
            day: f"{name}/day={partition}"
            for day, partition in partition_by_day.items()
        }


def _parse_folder_number(folder: str) -> int:
    return int(folder.partition("-")[0])


def _bucket_start_day(day: int | Column) -> int | Column:
    return day - day % _DAYS_PER_BUCKET
