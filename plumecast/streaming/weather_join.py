"""Join polls to weather data, regardless of which side arrives first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.functions.aqi import aqi_of
from plumecast.functions.clock import instant
from plumecast.functions.numeric import all_not_null
from plumecast.operators.cleaning import join_weather
from plumecast.schema import (
    ELEMENT_ORDER,
    POLL_ORDER,
    READING_KEY,
    WEATHER_COLUMNS,
    WEATHER_SCHEMA,
)
from plumecast.sources.keyed_table import TableSpec
from plumecast.sources.latest import POLLED_READINGS, WEATHER_HOURS, absorb
from plumecast.sources.pollution import current_readings
from plumecast.sources.weather import weather_reports
from plumecast.streaming.base import TableStream, split_feeds

_JOINED_SPEC = TableSpec(
    schema=f"station_id bigint, event_time timestamp, pm2_5 double, aqi bigint, {WEATHER_SCHEMA}",
    key=["station_id", "event_time"],
    description="Polled readings with the weather at their instant",
    partition_seconds="unix_seconds(event_time)",
    event_time="event_time",
)


class WeatherJoinStream(TableStream):
    """Joins the latest version of each reading to the latest version of its hourly weather.

    Spark's stream-stream join is append-only. Here, a revision on either side updates the joined
    row, and an incomplete weather revision deletes it. Expects input from `with_weather_feed`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._table("joined", _JOINED_SPEC)
        self._readings = self._table("readings", POLLED_READINGS)
        self._weather = self._table("weather", WEATHER_HOURS)

    def process(self, batch_df: DataFrame) -> None:
        pollution_payloads, weather_payloads = split_feeds(batch_df)
        polls = current_readings(pollution_payloads).filter(F.isnotnull("pm2_5"))
        new_readings = absorb(self._readings, polls, POLL_ORDER)
        new_weather = absorb(
            self._weather, weather_reports(weather_payloads), ELEMENT_ORDER
        )

        affected_keys = new_readings.select(*READING_KEY).union(
            new_weather.select(*READING_KEY)
        )
        days = {*self._readings.days_of(affected_keys)} & {*self._readings.days()}
        readings = self._readings.read(days).join(affected_keys, READING_KEY, "semi")
        joined_df = join_weather(readings, self._weather.read(days)).withColumns(
            {"event_time": instant(F.col("epoch_s")), "aqi": aqi_of(F.col("pm2_5"))}
        )
        self.output.upsert(joined_df, delete_where=~all_not_null(WEATHER_COLUMNS))
