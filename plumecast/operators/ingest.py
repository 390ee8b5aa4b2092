"""Transform parsed readings into feature table rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.functions.aqi import (
    GAPPED_BREAKPOINTS,
    AqiBreakpoint,
    aqi_change,
    aqi_of,
)
from plumecast.functions.clock import calendar_fields, instant
from plumecast.functions.numeric import all_not_null
from plumecast.operators.cleaning import with_change_rate
from plumecast.operators.series import (
    SeriesSpec,
    assign_balanced_blocks,
    preceding_max,
    with_scans,
)
from plumecast.operators.versions import get_latest_records
from plumecast.schema import (
    ELEMENT_ORDER,
    FEATURE_COLUMNS,
    POLL_ORDER,
    POLLUTANTS,
    READING_KEY,
)

POLL_SERIES = SeriesSpec(["station_id"], POLL_ORDER)


def with_derived_columns(
    readings: DataFrame, breakpoints: Sequence[AqiBreakpoint] = GAPPED_BREAKPOINTS
) -> DataFrame:
    """Add the AQI, event time and UTC calendar fields derived from each reading."""
    epoch_s = F.col("epoch_s")
    return readings.withColumns(
        {"aqi": aqi_of(F.col("pm2_5"), breakpoints), "event_time": instant(epoch_s)}
        | calendar_fields(epoch_s)
    )


def latest_aqi(
    features: DataFrame, group_columns: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Return `epoch_s` and `aqi` from each station's latest row, even if that AQI is null."""
    return features.groupBy(*group_columns).agg(
        F.max("epoch_s").alias("epoch_s"), F.max_by("aqi", "epoch_s").alias("aqi")
    )


def backfill_features(readings: DataFrame) -> DataFrame:
    """Build feature rows from historical readings, deduplicated by station and timestamp.

    The latest version of each reading is kept. The AQI change is computed across chunks and
    starts at 0, regardless of what is already stored.
    """
    deduplicated = get_latest_records(
        readings.filter(F.isnotnull("pm2_5")), READING_KEY, ELEMENT_ORDER
    )
    return with_change_rate(with_derived_columns(deduplicated)).select(*FEATURE_COLUMNS)


def hourly_features(polls: DataFrame, stored: DataFrame) -> DataFrame:
    """Build one feature row per complete poll, as if the distinct polls were written sequentially.

    A poll's AQI change is relative to the station's row with the latest timestamp just before the
    write. That row is the running maximum of (timestamp, arrival order) over the earlier polls, so
    the writes do not need to be replayed. The latest stored row is included as a poll with a null
    arrival order, which sorts first.
    """
    complete_polls = with_derived_columns(polls.filter(all_not_null(POLLUTANTS)))
    poll_log = assign_balanced_blocks(
        complete_polls.unionByName(latest_aqi(stored), allowMissingColumns=True),
        POLL_SERIES,
    )
    latest_preceding = preceding_max(F.struct("epoch_s", *POLL_ORDER, "aqi"))
    return (
        with_scans(poll_log, {"_head": latest_preceding}, POLL_SERIES)
        .filter(F.isnotnull("payload_id"))
        .withColumn("aqi_change_rate", aqi_change(F.col("aqi"), F.col("_head.aqi")))
        .select("payload_id", "fetched_at", *FEATURE_COLUMNS)
    )
