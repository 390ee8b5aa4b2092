"""Hourly ingest job: convert polled payloads into feature rows and upsert them.

A poll's AQI change depends on the table state at write time, so reprocessing it is not idempotent.
Computed rows are therefore written to a write-ahead journal keyed by payload ID, then replayed
into the feature table. The table commit records the last journal version applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.jobs.run_log import RunLog
from plumecast.operators.ingest import hourly_features
from plumecast.operators.versions import get_latest_records
from plumecast.schema import FEATURE_SCHEMA, POLL_ORDER, READING_KEY
from plumecast.sources.feature_store import FeatureTable
from plumecast.sources.keyed_table import KeyedTable, TableSpec
from plumecast.sources.landing import LandingZone
from plumecast.sources.pollution import current_readings

JOB = "ingest"

_JOURNAL = TableSpec(
    schema=f"run bigint, payload_id bigint, fetched_at timestamp, {FEATURE_SCHEMA}",
    key=["payload_id"],
    description="The feature row that each ingested poll produced",
    partition_seconds="unix_seconds(fetched_at)",
)


def _replay_journal(table: KeyedTable, journal: KeyedTable) -> None:
    applied = table.head().marks.get(JOB, 0)
    latest = journal.head().number
    if applied < latest:
        pending = journal.read(journal.days(after=applied)).filter(
            F.col("run") > applied
        )
        table.publish(
            table.stage(get_latest_records(pending, READING_KEY, POLL_ORDER)),
            {JOB: latest},
        )


def run_hourly_ingest(landing: LandingZone, features: FeatureTable) -> DataFrame:
    """Incrementally ingest polls from the landing zone and return the updated feature table.

    Only new files are read, and previously ingested polls are not parsed again. Polls are applied
    in fetch order. Late-arriving polls are applied after those from earlier runs.
    """
    spark = features.spark
    table = features.get_or_create()
    journal = KeyedTable.get_or_create(
        spark, f"{features.path}/ingest_journal", _JOURNAL
    )

    def process_batch(payloads: DataFrame) -> None:
        ingested_df = journal.read(journal.days_of(payloads))
        polls = current_readings(payloads.join(ingested_df, "payload_id", "left_anti"))
        features_df = hourly_features(
            polls.dropDuplicates(["payload_id"]), features.outline()
        )
        journal.upsert(features_df.withColumn("run", F.lit(journal.head().number + 1)))
        _replay_journal(table, journal)

    with RunLog(features, JOB).run():
        _replay_journal(table, journal)
        landing.process_new(spark, journal.path, process_batch)
    return table.read()
