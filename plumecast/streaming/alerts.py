"""Notifications for forecasts that change a station's alert level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.operators.forecasts import with_alerts
from plumecast.operators.series import (
    SeriesSpec,
    assign_balanced_blocks,
    series_max,
    with_lag_columns,
    with_scans,
)
from plumecast.operators.versions import get_latest_records
from plumecast.schema import RUN_ORDER
from plumecast.sources.keyed_table import TableSpec
from plumecast.streaming.base import TableStream

_NOTIFICATIONS_SPEC = TableSpec(
    schema="run_id bigint, station_id bigint, issued_at timestamp, worst_aqi bigint, "
    "previous_level string, alert_level string",
    key=["run_id"],
    description="Forecast runs that changed a station's alert level",
    event_time="issued_at",
    partition_seconds="unix_seconds(issued_at)",
)
_ALERT_LEVELS_SPEC = TableSpec(
    schema="station_id bigint, issued_at timestamp, run_id bigint, alert_level string",
    key=["station_id"],
    description="Each station's level by its last complete forecast",
)
_RUN_SERIES = SeriesSpec(["station_id"], [*RUN_ORDER, "remembered"])


class AlertChangeStream(TableStream):
    """Writes a notification for a station's first forecast and for each alert level change.

    Runs with a missing prediction are ignored. Runs no newer than the one that set the current
    level are also ignored, as they are either duplicates or too stale to alert on.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._table("notices", _NOTIFICATIONS_SPEC)
        self._levels = self._table("levels", _ALERT_LEVELS_SPEC)

    def process(self, batch_df: DataFrame) -> None:
        runs = (
            with_alerts(batch_df)
            .filter(F.isnotnull("alert_level"))
            .select("station_id", *RUN_ORDER, "worst_aqi", "alert_level")
            .distinct()
            .withColumn("remembered", F.lit(False))
        )
        state_df = self._levels.read().withColumn("remembered", F.lit(True))
        combined_df = assign_balanced_blocks(
            runs.unionByName(state_df, allowMissingColumns=True), _RUN_SERIES
        )

        sort_key = F.struct(*RUN_ORDER)
        last_processed_key = F.col("handled")
        scans = {"handled": series_max(F.when(F.col("remembered"), sort_key))}
        self.output.upsert(
            with_lag_columns(
                with_scans(combined_df, scans, _RUN_SERIES),
                {"previous_level": "alert_level"},
                _RUN_SERIES,
            )
            .filter(last_processed_key.isNull() | (sort_key > last_processed_key))
            .filter(~F.col("alert_level").eqNullSafe(F.col("previous_level")))
        )
        # Update state last for idempotency: a replay writes either the same notifications or none.
        self._levels.upsert(
            get_latest_records(combined_df, *_RUN_SERIES).filter(~F.col("remembered"))
        )
