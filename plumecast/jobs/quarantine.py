"""Validate landed payloads and quarantine invalid ones with their raw text and failure reason."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.schema import PAYLOAD_SCHEMA
from plumecast.sources.keyed_table import KeyedTable, TableSpec
from plumecast.sources.landing import Feeds
from plumecast.sources.pollution import check_current, check_history
from plumecast.sources.weather import check_weather

_QUARANTINE = TableSpec(
    schema=f"feed string, {PAYLOAD_SCHEMA}, reason string",
    key=["feed", "payload_id"],
    description="Payloads that failed validation",
    partition_seconds="unix_seconds(fetched_at)",
    event_time="fetched_at",
)
_CHECKS = {"current": check_current, "history": check_history, "weather": check_weather}


def run_quarantine(spark: SparkSession, feeds: Feeds, table_path: str) -> DataFrame:
    """Validate newly landed payloads and return the full quarantine table at `table_path`.

    A record missing its ID, station or timestamp is quarantined with the reason `unreadable`. Its
    raw text is stored as the payload, and a hash of that text is used as the payload ID.
    """
    table = KeyedTable.get_or_create(spark, table_path, _QUARANTINE)
    for feed, landing in feeds._asdict().items():
        process_batch = partial(_quarantine_invalid_records, table, feed)
        landing.process_new(
            spark, f"{table.path}/{feed}", process_batch, with_unreadable=True
        )
    return table.read()


def _quarantine_invalid_records(
    table: KeyedTable, feed: str, records: DataFrame
) -> None:
    unreadable_columns = {
        "payload_id": F.xxhash64("unreadable"),
        "payload": F.col("unreadable"),
        "reason": F.lit("unreadable"),
    }
    checked_df = _CHECKS[feed](
        records.filter(F.isnull("unreadable")).drop("unreadable")
    )
    invalid_df, unreadable_df = (
        df.withColumn("feed", F.lit(feed)).to(table.schema)
        for df in (
            checked_df.filter(F.isnotnull("reason")),
            records.filter(F.isnotnull("unreadable")).withColumns(unreadable_columns),
        )
    )
    table.upsert(invalid_df.unionByName(unreadable_df).distinct())
