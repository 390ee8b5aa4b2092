"""Spark session setup. Results do not depend on these settings, so any session can be used."""

import io
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from plumecast.storage import Location, create_working_folder

_ARCHIVE = "plumecast-sources.zip"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Long-running streams need Spark to clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default 100-entry cache can retain for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing is faster on the driver for a few day partitions, and with a few tasks for many.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "plumecast", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master and memory come from `spark-submit` or `extra_conf`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (extra_conf or {}))
        .getOrCreate()
    )


def estimate_partition_count(
    spark: SparkSession, total_work: int, work_per_task: int
) -> int:
    """Estimate partitions for a small but compute-heavy stage that Spark would under-partition."""
    return max(4 * spark.sparkContext.defaultParallelism, total_work // work_per_task)


def _add_sources(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not it is installed on the executors."""
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    target = Location(spark, create_working_folder(spark)) / _ARCHIVE
    target.create(buffer.getvalue())
    spark.sparkContext.addPyFile(target.qualified())
