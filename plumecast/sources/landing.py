"""Batch and streaming readers for landing zones.

Clients of the pollution and weather APIs write responses to a directory as Parquet or JSON Lines
records with `payload_id`, `station_id`, `fetched_at` and the response body in `payload`.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.functions.numeric import all_not_null
from plumecast.schema import PAYLOAD_SCHEMA
from plumecast.sources.bodies import allow_duplicate_json_keys
from plumecast.storage import Location, releasing_pins

# By default, a file stream skips files over a week older than the latest, such as a backlog.
_MAX_FILE_AGE = "36500d"


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than that.

    Payloads compress well, so even one small file can be expensive to parse. Inputs with enough
    partitions are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@dataclass(frozen=True)
class LandingZone:
    """A directory or single file of landed records.

    The first three columns of `schema` (record ID, entity ID and timestamp) are required. A record
    missing any of them is treated as unreadable and dropped unless explicitly requested.
    """

    path: str
    file_format: str = "parquet"
    schema: str = PAYLOAD_SCHEMA

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all valid records landed so far as a batch."""
        records_df = spark.read.load(self.path, self.file_format, self.schema)
        return ensure_min_partitions(
            records_df.filter(_has_required_fields(records_df))
        )

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream valid records, oldest file first."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        records_df = self._files(spark, self.file_format, self.schema, **options)
        return records_df.filter(_has_required_fields(records_df))

    def stream_with_unreadable(self, spark: SparkSession) -> DataFrame:
        """Stream all records, keeping the raw text of invalid ones in the `unreadable` column."""
        if self.file_format == "json":
            lines_df = self._files(spark, "text", "value string").filter(
                F.col("value").rlike(r"\S")
            )
            records_df = lines_df.select(
                F.from_json("value", self.schema).alias("fields"), "value"
            )
        else:
            fields = F.struct("*")
            records_df = self._files(spark, self.file_format, self.schema).select(
                fields.alias("fields"),
                F.to_json(fields, {"timeZone": "UTC"}).alias("value"),
            )
        records_df = records_df.select("fields.*", "value")
        unreadable_text = F.when(~_has_required_fields(records_df), F.col("value"))
        return records_df.withColumn("unreadable", unreadable_text).drop("value")

    def process_new(
        self,
        spark: SparkSession,
        checkpoint_root: str,
        batch_handler: Callable[[DataFrame], None],
        with_unreadable: bool = False,
    ) -> None:
        """Call `batch_handler` on records from files not yet checkpointed in `checkpoint_root`.

        An interrupted batch is replayed on restart, so the handler must be idempotent. It runs
        inside `releasing_pins`.
        """
        errors = []

        def process_batch(batch_df: DataFrame, _: int) -> None:
            try:
                with releasing_pins():
                    batch_handler(ensure_min_partitions(batch_df))
            except Exception as error:
                errors.append(error)
                raise

        source_id = uuid.uuid5(
            uuid.NAMESPACE_URL, Location(spark, self.path).qualified()
        )
        stream_df = (
            self.stream_with_unreadable(spark)
            if with_unreadable
            else self.stream(spark)
        )
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(availableNow=True)
            .start(checkpointLocation=f"{checkpoint_root}/progress/{source_id}")
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not errors:
                raise
        if errors:
            raise errors[0]

    def _files(
        self, spark: SparkSession, file_format: str, schema: str, **options
    ) -> DataFrame:
        allow_duplicate_json_keys(spark)
        path = self.path
        if Location(spark, path).is_file():
            # A file stream requires a directory or a glob, so match a single file with a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = parent_dir + separator + "{" + file_name + "}"
        return spark.readStream.load(
            path, file_format, schema, maxFileAge=_MAX_FILE_AGE, **options
        )


def _has_required_fields(df: DataFrame) -> Column:
    return all_not_null(df.columns[:3])


class Feeds(NamedTuple):
    """Landing zones for the current pollution, pollution history and weather feeds."""

    current: LandingZone
    history: LandingZone
    weather: LandingZone
