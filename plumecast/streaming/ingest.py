"""Streaming ingestion of polls into the feature table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumecast.functions.aqi import aqi_change
from plumecast.functions.numeric import all_not_null
from plumecast.operators.ingest import with_derived_columns
from plumecast.operators.series import with_lag_columns
from plumecast.operators.versions import upsert_rows
from plumecast.schema import POLL_ORDER, POLLUTANTS, READING_KEY
from plumecast.sources.feature_store import FeatureTable
from plumecast.sources.latest import POLLED_READINGS, absorb
from plumecast.sources.pollution import current_readings
from plumecast.storage import materialize
from plumecast.streaming.base import TableStream


def _recompute_change_rates(
    stored_readings: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """Compute the AQI change for each new row and the row following it in the merged series."""
    merged_df = upsert_rows(
        stored_readings.withColumn("arrived", F.lit(False)),
        new_readings.select(*READING_KEY, "aqi", F.lit(True).alias("arrived")),
        READING_KEY,
    )
    return (
        with_lag_columns(
            merged_df, {"previous_aqi": "aqi", "follows_arrival": "arrived"}
        )
        .filter(F.col("arrived") | F.col("follows_arrival"))
        .withColumn("aqi_change_rate", aqi_change(F.col("aqi"), F.col("previous_aqi")))
        .select(*READING_KEY, "aqi_change_rate")
    )


class IngestStream(TableStream):
    """Upserts complete polls into the feature table, including late and revised readings.

    A streamed row's AQI change is always relative to the previous row by event time, so a late
    reading also corrects the streamed row after it. Rows from other writers may be replaced but
    are never partially updated. Regardless of its age, a reading requires only three days of its
    station's rows.
    """

    def __init__(self, features: FeatureTable, folder: str):
        super().__init__(features.spark, folder)
        self.output = features.get_or_create()
        self._features = features
        self._readings = self._table("readings", POLLED_READINGS)

    def process(self, batch_df: DataFrame) -> None:
        polls = current_readings(batch_df).filter(all_not_null(POLLUTANTS))
        new_readings = with_derived_columns(absorb(self._readings, polls, POLL_ORDER))
        station_days = materialize(self._days_around(new_readings))
        days = [day for (day,) in station_days.select("day").distinct().collect()]
        stored_readings = self.output.read(days).withColumn("day", self.output.day())
        adjacent_readings = stored_readings.join(
            station_days, station_days.columns, "semi"
        ).select(*READING_KEY, "aqi")
        streamed_readings = with_derived_columns(self._readings.read(days))
        self.output.upsert(
            streamed_readings.join(
                _recompute_change_rates(adjacent_readings, new_readings), READING_KEY
            )
        )

    def _days_around(self, new_readings: DataFrame) -> DataFrame:
        """Return each station's days with new readings and the nearest stored days on either side."""
        affected_days = new_readings.select(
            "station_id", self.output.day().alias("day")
        ).distinct()
        stored_days = self._features.station_days().join(
            affected_days, "station_id", "semi"
        )
        adjacent_days_window = (
            Window.partitionBy("station_id").orderBy("day").rowsBetween(-1, 1)
        )
        return (
            affected_days.withColumn("touched", F.lit(True))
            .unionByName(stored_days.withColumn("touched", F.lit(False)))
            .groupBy("station_id", "day")
            .agg(F.max("touched").alias("touched"))
            .withColumn("near", F.max("touched").over(adjacent_days_window))
            .filter("near")
            .select("station_id", "day")
        )
