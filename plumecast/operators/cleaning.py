"""Clean stored feature rows into readings for training and analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumecast.functions.aqi import aqi_change, aqi_of
from plumecast.functions.clock import instant
from plumecast.functions.numeric import all_not_null, nan_as_null
from plumecast.operators.blocking import make_block_assigner
from plumecast.operators.series import (
    previous_non_null,
    next_non_null,
    row_index,
    with_lag_columns,
    with_scans,
)
from plumecast.schema import (
    CALENDAR_COLUMNS,
    FEATURE_VALUES,
    POLLUTANTS,
    READING_KEY,
    WEATHER_COLUMNS,
)

# Trial data was written with timestamps up to this value, so rows at or before it are excluded.
TRIAL_CUTOFF_S = 1_700_000_010


def has_usable_pm2_5() -> Column:
    return (F.col("pm2_5") > 0) & ~F.isnan("pm2_5")


def is_usable(cutoff_s: int = TRIAL_CUTOFF_S) -> Column:
    return (F.col("epoch_s") > cutoff_s) & has_usable_pm2_5()


def filter_usable_readings(
    features: DataFrame, cutoff_s: int = TRIAL_CUTOFF_S
) -> DataFrame:
    """Keep rows after the cutoff with positive PM2.5 and recompute AQI on the contiguous scale."""
    return (
        features.filter(is_usable(cutoff_s))
        .select(
            *READING_KEY,
            aqi_of(F.col("pm2_5")).alias("aqi"),
            *POLLUTANTS,
            *CALENDAR_COLUMNS,
            instant(F.col("epoch_s")).alias("event_time"),
        )
        .withColumns(nan_as_null(POLLUTANTS))
    )


def _change_from_previous(readings: DataFrame) -> DataFrame:
    change = aqi_change(F.col("aqi"), F.col("_previous"))
    return readings.withColumn("aqi_change_rate", change).drop("_previous")


def with_change_rate(readings: DataFrame) -> DataFrame:
    """Compute `aqi_change_rate` from the station's previous row, regardless of the time gap."""
    return _change_from_previous(with_lag_columns(readings, {"_previous": "aqi"}))


def clean_history(features: DataFrame, cutoff_s: int = TRIAL_CUTOFF_S) -> DataFrame:
    """Return usable readings with a chronological row index and AQI change per station."""
    scans = {"row_index": row_index(), "_previous": previous_non_null(F.col("aqi"))}
    scanned = with_scans(filter_usable_readings(features, cutoff_s), scans)
    return _change_from_previous(scanned).select(
        *READING_KEY, "row_index", *FEATURE_VALUES
    )


def join_weather(
    readings: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join weather to readings on station and exact timestamp, with no tolerance."""
    # Spark estimates the size of weather from its compressed payloads and would broadcast it.
    # Use a sort-merge join: weather grows with the readings and is already sorted by the join key.
    return readings.join(
        weather.select(*READING_KEY, *WEATHER_COLUMNS).hint("merge"), READING_KEY, how
    )


def history_with_weather(
    features: DataFrame, weather: DataFrame, cutoff_s: int = TRIAL_CUTOFF_S
) -> DataFrame:
    """Return usable readings with complete weather data, assigned to time blocks.

    The AQI change is relative to the previous usable reading, even if that reading has no weather.
    It is still computed after the join so that it shares a shuffle with downstream windows.
    """
    readings = filter_usable_readings(features, cutoff_s)
    assign_blocks = make_block_assigner(readings)
    joined = assign_blocks(join_weather(readings, weather, "left"))
    scans = {"_previous": previous_non_null(F.col("aqi"))}
    scanned = with_scans(joined, scans, outline=assign_blocks(readings))
    # Recompute `event_time` here to keep it out of both shuffles.
    timestamped = scanned.withColumn("event_time", instant(F.col("epoch_s")))
    return _change_from_previous(timestamped).filter(all_not_null(WEATHER_COLUMNS))


def fill_missing(
    readings: DataFrame, columns: Sequence[str] = tuple(POLLUTANTS)
) -> DataFrame:
    """Backward-fill missing values per station, then forward-fill any that remain.

    `filled_values` is the number of values filled in each row.
    """
    normalized = readings.select(*READING_KEY, *columns).withColumns(
        nan_as_null(columns)
    )
    scans = {f"_next_{name}": next_non_null(F.col(name)) for name in columns}
    scans |= {f"_last_{name}": previous_non_null(F.col(name)) for name in columns}
    filled = {
        name: F.coalesce(name, f"_next_{name}", f"_last_{name}") for name in columns
    }
    filled_count = sum(
        (F.isnull(name) & filled[name].isNotNull()).cast("long") for name in columns
    )
    return with_scans(normalized, scans).select(
        *READING_KEY,
        *(value.alias(name) for name, value in filled.items()),
        filled_count.alias("filled_values"),
    )
