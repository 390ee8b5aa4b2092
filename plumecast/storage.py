"""Shared storage utilities for small metadata files, working directories and reliable checkpoints."""

import copy
import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


class Location:
    """A path on any Hadoop-compatible file system. Data file I/O is left to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child._hadoop_path = (
            f"{self.path}/{name}",
            self._hadoop_path.suffix(f"/{name}"),
        )
        return child

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read(self) -> bytes:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create this file atomically. Raise `FileExistsError` if it already exists."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(self.path)


class JsonLog:
    """An append-only log stored as a directory of JSON documents numbered from 1."""

    def __init__(self, folder: Location):
        self._folder = folder

    def last_number(self) -> int:
        """Find the last sequence number by binary search, as streaming logs grow too long to list."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._file(n).exists()
        )

    def last(self) -> Any:
        """Return the latest document, or None if the log is empty."""
        number = self.last_number()
        return json.loads(self._file(number).read()) if number else None

    def append(self, document: Any, number: int | None = None) -> None:
        """Append a document. Raise `FileExistsError` if another writer used its sequence number."""
        number = self.last_number() + 1 if number is None else number
        self._file(number).create(json.dumps(document).encode())

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can read and write.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _register_exit_cleanup(
            Location(spark, tempfile.mkdtemp(prefix="plumecast-"))
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_working_folder(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    working_dir = (
        Location(spark, get_shared_folder(spark)) / f"plumecast-{uuid.uuid4().hex}"
    )
    working_dir._fs.mkdirs(working_dir._hadoop_path)
    return _register_exit_cleanup(working_dir)


def _register_exit_cleanup(temp_dir: Location) -> str:
    temp_dir._fs.deleteOnExit(temp_dir._hadoop_path)
    return temp_dir.path


def _register_scoped_cleanup(temp_dir: Location) -> str:
    if cleanup_stack := _CLEANUP_STACK.get():
        # Unregister the path so a streaming job's delete-on-exit list does not grow unbounded.
        cleanup_stack.callback(temp_dir._fs.cancelDeleteOnExit, temp_dir._hadoop_path)
        cleanup_stack.callback(temp_dir._fs.delete, temp_dir._hadoop_path, True)
    return temp_dir.path


@contextmanager
def releasing_pins() -> Iterator[None]:
    """On exit, delete files written by `materialize_parquet` and `materialize_rdd` in this context.

    The DataFrames and RDDs they returned become unreadable. Data materialized outside the context
    or in another thread is unaffected.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of queries built in this context as soon as each query finishes."""
    is_outermost = spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() != "true"
    if is_outermost:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if is_outermost:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, kept until `releasing_pins` or the application exits.

    Parquet is much smaller than a checkpoint and supports column pruning. Upstream shuffle files
    are deleted immediately rather than at a later garbage collection. `other_dfs` are appended
    sequentially, so only one DataFrame's shuffle files are on disk at a time.
    """
    spark = df.sparkSession
    path = f"{_register_scoped_cleanup(Location(spark, create_working_folder(spark)))}/rows"
    with dropping_shuffles(spark):
        for input_df in (df, *other_dfs):
            input_df.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_rdd(spark: SparkSession, rdd: RDD) -> RDD:
    """Checkpoint an RDD, preserving its partitions. Files are deleted when `releasing_pins` exits."""
    get_shared_folder(spark)
    # Derive a new RDD to get a separate checkpoint directory, even if `rdd` already has one.
    checkpointed_rdd = rdd.mapPartitions(iter)
    checkpointed_rdd.checkpoint()
    checkpointed_rdd.count()
    _register_scoped_cleanup(Location(spark, checkpointed_rdd.getCheckpointFile()))
    return checkpointed_rdd
