"""Hourly feed health metrics: the share of valid polls and rejection counts by reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.sources.keyed_table import TableSpec
from plumecast.sources.pollution import check_current
from plumecast.storage import materialize
from plumecast.streaming.base import TableStream

REJECTION_REASONS = ["empty", "not_json", "no_data", "no_time", "missing_pollutant"]

_POLLS_SPEC = TableSpec(
    schema="payload_id bigint, hour_start timestamp, reason string",
    key=["payload_id"],
    description="Each poll's hour of fetching, and why it was rejected",
    partition_seconds="unix_seconds(hour_start)",
)
_HOURLY_HEALTH_SPEC = TableSpec(
    schema="hour_start timestamp, poll_count bigint, usable_share double, "
    + ", ".join(f"{reason}_polls bigint" for reason in REJECTION_REASONS),
    key=["hour_start"],
    description="Polls per hour of fetching, by the reason they were rejected for",
    partition_seconds="unix_seconds(hour_start)",
    event_time="hour_start",
)


class FeedHealthStream(TableStream):
    """Surfaces pollution API outages, since ingestion silently skips invalid polls.

    Every distinct poll is counted, however late it arrives. No watermark is used, because clock
    skew or a backlog would make it drop the polls that reveal an outage. Instead, the metrics are
    recomputed for each day affected by a batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._table("hours", _HOURLY_HEALTH_SPEC)
        self._polls = self._table("polls", _POLLS_SPEC)

    def process(self, batch_df: DataFrame) -> None:
        hour_start = F.window("fetched_at", "1 hour")["start"].alias("hour_start")
        polls = materialize(
            check_current(batch_df)
            .select("payload_id", hour_start, "reason")
            .distinct()
        )
        self._polls.upsert(polls, stored=True)
        reason = F.col("reason")
        self.output.upsert(
            self._polls.read(self._polls.days_of(polls))
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("poll_count"),
                F.avg(reason.isNull().cast("int")).alias("usable_share"),
                *(
                    F.count_if(reason == name).alias(f"{name}_polls")
                    for name in REJECTION_REASONS
                ),
            )
        )
