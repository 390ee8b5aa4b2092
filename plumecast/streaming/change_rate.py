"""Compute the AQI change for each poll, in arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.functions.aqi import GAPPED_BREAKPOINTS, aqi_change, aqi_of
from plumecast.operators.ingest import POLL_SERIES
from plumecast.operators.series import assign_balanced_blocks, preceding_max, with_scans
from plumecast.schema import POLL_ORDER, READING_KEY
from plumecast.sources.keyed_table import TableSpec
from plumecast.sources.pollution import current_readings
from plumecast.streaming.base import TableStream

_CHANGES_SPEC = TableSpec(
    schema="payload_id bigint, station_id bigint, epoch_s bigint, aqi bigint, "
    "aqi_change_rate bigint, is_late boolean",
    key=["payload_id"],
    description="The change in AQI that each poll brought",
    partition_seconds="epoch_s",
)
_LAST_READINGS_SPEC = TableSpec(
    schema="station_id bigint, epoch_s bigint, aqi bigint",
    key=["station_id"],
    description="Each station's last reading that was not late",
)


def _latest_reading_sort_key() -> Column:
    """Build a sort key whose maximum is the latest reading, breaking ties by earliest arrival.

    A reading from the state table has no arrival time and is treated as preceding all polls.
    """
    return F.struct(
        "epoch_s",
        F.isnull("payload_id").alias("remembered"),
        F.bitwise_not(F.unix_micros("fetched_at")),
        F.bitwise_not("payload_id"),
        "aqi",
    )


class ChangeRateStream(TableStream):
    """Keeps each station's latest timestamp and AQI as state, and emits one row per poll with PM2.5.

    A poll is late if its reading is no newer than one already seen. Late polls get a null change
    rate and affect no other row. Polls are expected in `fetched_at`, `payload_id` order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._table("changes", _CHANGES_SPEC)
        self._last = self._table("last_readings", _LAST_READINGS_SPEC)

    def process(self, batch_df: DataFrame) -> None:
        polls = (
            current_readings(batch_df)
            .filter(F.isnotnull("pm2_5"))
            .select(
                *READING_KEY,
                *POLL_ORDER,
                aqi_of(F.col("pm2_5"), GAPPED_BREAKPOINTS).alias("aqi")
            )
            .distinct()
        )
        combined_df = assign_balanced_blocks(
            polls.unionByName(self._last.read(), allowMissingColumns=True), POLL_SERIES
        )

        is_late = (F.col("epoch_s") <= F.col("last.epoch_s")).eqNullSafe(True)
        change_rate = F.when(~is_late, aqi_change(F.col("aqi"), F.col("last.aqi")))
        is_poll = F.isnotnull("payload_id")
        emitted_df = self.output.read(self.output.days_of(combined_df.filter(is_poll)))
        self.output.upsert(
            with_scans(
                combined_df,
                {"last": preceding_max(_latest_reading_sort_key())},
                POLL_SERIES,
            )
            .filter(is_poll)
            .withColumns({"is_late": is_late, "aqi_change_rate": change_rate})
            .join(emitted_df, "payload_id", "left_anti")
        )
        # Update state last for idempotency: a replay sees either the old state or all its rows written.
        latest_readings = combined_df.groupBy("station_id").agg(
            F.max(_latest_reading_sort_key()).alias("last")
        )
        self._last.upsert(
            latest_readings.select("station_id", "last.*").filter(~F.col("remembered"))
        )
