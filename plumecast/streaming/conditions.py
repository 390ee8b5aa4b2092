"""Streaming aggregations over polls: current conditions and daily AQI statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.functions.aqi import aqi_of, category_of
from plumecast.functions.clock import DAY_S, utc_date
from plumecast.operators.summaries import is_unhealthy
from plumecast.operators.versions import get_latest_records
from plumecast.schema import ROWS_PER_DAY, POLL_ORDER, READING_KEY
from plumecast.sources.keyed_table import TableSpec
from plumecast.sources.latest import POLLED_READINGS, absorb
from plumecast.sources.pollution import current_readings
from plumecast.streaming.base import TableStream

_LIVE_CONDITIONS_SPEC = TableSpec(
    schema="station_id bigint, epoch_s bigint, aqi bigint, category string, window_rows bigint, "
    "aqi_rolling_mean_24h double, aqi_rolling_std_24h double, "
    "recent array<struct<epoch_s: bigint, fetched_at: timestamp, payload_id: bigint, aqi: bigint>>",
    key=["station_id"],
    description="Each station's newest AQI and its last 24 readings",
)
_DAILY_AQI_SPEC = TableSpec(
    schema="station_id bigint, reading_date date, reading_count bigint, mean_aqi double, "
    "max_aqi bigint, unhealthy_readings bigint",
    key=["station_id", "reading_date"],
    description="AQI per station and UTC date",
    partition_seconds=f"unix_date(reading_date) * {DAY_S}L",
)


def _aggregate_live_conditions(readings: DataFrame) -> DataFrame:
    latest_versions = get_latest_records(readings, READING_KEY, POLL_ORDER)
    return (
        get_latest_records(
            latest_versions, ["station_id"], ["epoch_s"], count=ROWS_PER_DAY
        )
        .groupBy("station_id")
        .agg(
            F.max("epoch_s").alias("epoch_s"),
            F.max_by("aqi", "epoch_s").alias("aqi"),
            F.count("*").alias("window_rows"),
            F.avg("aqi").alias("aqi_rolling_mean_24h"),
            F.coalesce(F.stddev_samp("aqi"), F.lit(0.0)).alias("aqi_rolling_std_24h"),
            F.sort_array(F.collect_list(F.struct("epoch_s", *POLL_ORDER, "aqi"))).alias(
                "recent"
            ),
        )
        .withColumn("category", category_of(F.col("aqi")))
    )


class LiveConditionsStream(TableStream):
    """Maintains one row per station with its latest AQI and statistics over its last 24 readings.

    Those readings are stored in the `recent` column. No other state is needed, because a reading
    evicted from the 24-row window can never re-enter it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._table("board", _LIVE_CONDITIONS_SPEC)

    def process(self, batch_df: DataFrame) -> None:
        polls = current_readings(batch_df).filter(F.isnotnull("pm2_5"))
        batch_conditions = _aggregate_live_conditions(
            polls.withColumn("aqi", aqi_of(F.col("pm2_5")))
        )
        state_df = self.output.read().select(
            "station_id", F.col("recent").alias("known")
        )
        merged_recent = F.coalesce(F.concat("recent", "known"), "recent")
        readings = batch_conditions.join(state_df, "station_id", "left").select(
            "station_id", F.inline(merged_recent)
        )
        self.output.upsert(_aggregate_live_conditions(readings))


class DailyAqiStream(TableStream):
    """Maintains AQI aggregates per station and UTC date, using only each reading's latest version.

    A revision can lower a daily maximum, so each affected day is recomputed from its readings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._table("days", _DAILY_AQI_SPEC)
        self._readings = self._table("readings", POLLED_READINGS)

    def process(self, batch_df: DataFrame) -> None:
        polls = current_readings(batch_df).filter(F.col("pm2_5") > 0)
        new_readings = absorb(self._readings, polls, POLL_ORDER)
        derived_columns = {
            "reading_date": utc_date(F.col("epoch_s")),
            "aqi": aqi_of(F.col("pm2_5")),
        }
        key_columns = list(_DAILY_AQI_SPEC.key)
        affected_keys = (
            new_readings.withColumns(derived_columns).select(*key_columns).distinct()
        )
        self.output.upsert(
            self._readings.read(self._readings.days_of(new_readings))
            .withColumns(derived_columns)
            .join(affected_keys, key_columns, "semi")
            .groupBy(*key_columns)
            .agg(
                F.count("*").alias("reading_count"),
                F.avg("aqi").alias("mean_aqi"),
                F.max("aqi").alias("max_aqi"),
                F.count_if(is_unhealthy()).alias("unhealthy_readings"),
            )
        )
