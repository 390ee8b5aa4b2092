"""Build model inputs and targets.

All offsets are in rows, not hours, regardless of the column name, so a window with a missing hour
spans more time. Use `find_reading_gaps` in `operators.audit` to locate these gaps.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from plumecast.functions.clock import calendar_fields, cyclical_fields, to_local_seconds
from plumecast.functions.numeric import all_not_null, snap_to_zero
from plumecast.operators.blocking import make_block_assigner
from plumecast.operators.cleaning import (
    join_weather,
    history_with_weather,
    filter_usable_readings,
)
from plumecast.operators.lookup import join_on_station
from plumecast.operators.series import with_window_columns
from plumecast.operators.versions import get_latest_records
from plumecast.schema import (
    ROWS_PER_DAY,
    HORIZONS,
    LAGS,
    READING_KEY,
    TARGETS,
    TRAINING_COLUMNS,
    WEATHER_COLUMNS,
)
from plumecast.storage import materialize

LOOKBACK_ROWS = max(LAGS)
MAX_LOOKAHEAD_ROWS = ROWS_PER_DAY * max(HORIZONS)


def _rolling_24h(
    agg_func: Callable[[str], Column], column: str, window: WindowSpec, min_rows: int
) -> Column:
    day_window = window.rowsBetween(1 - ROWS_PER_DAY, 0)
    return F.when(
        F.count(column).over(day_window) >= min_rows, agg_func(column).over(day_window)
    )


def _add_aqi_trends(
    rows: DataFrame, window: WindowSpec, min_rows: int = ROWS_PER_DAY
) -> DataFrame:
    lags = {
        name: F.lag("aqi", offset).over(window).cast("double")
        for offset, name in LAGS.items()
    }
    rolling_stats = {
        "aqi_rolling_mean_24h": _rolling_24h(F.avg, "aqi", window, min_rows),
        "aqi_rolling_std_24h": _rolling_24h(F.stddev_samp, "aqi", window, min_rows),
    }
    return rows.withColumns(lags | rolling_stats)


def _add_weather_trends(
    rows: DataFrame, window: WindowSpec, min_rows: int = ROWS_PER_DAY
) -> DataFrame:
    trends = {
        "humidity_change_24h": F.col("humidity")
        - F.lag("humidity", ROWS_PER_DAY).over(window),
        "wind_speed_rolling_mean_24h": _rolling_24h(
            F.avg, "wind_speed", window, min_rows
        ),
        "precipitation_sum_24h": _rolling_24h(F.sum, "precipitation", window, min_rows),
    }
    return rows.withColumns(trends).withColumns(
        {name: snap_to_zero(F.col(name)) for name in trends}
    )


def add_trends(
    rows: DataFrame, window: WindowSpec, min_rows: int = ROWS_PER_DAY
) -> DataFrame:
    """Add all AQI and weather trends over `window`. Rolling aggregates require `min_rows` values."""
    return _add_weather_trends(
        _add_aqi_trends(rows, window, min_rows), window, min_rows
    )


def with_cyclical_features(readings: DataFrame) -> DataFrame:
    """Add sine and cosine encodings of `month_of_year` and `hour_of_day`."""
    return readings.withColumns(
        cyclical_fields(F.col("month_of_year"), F.col("hour_of_day"))
    )


def with_local_calendar(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Join `stations` and compute the calendar columns in local time using `utc_offset_s`.

    Readings with no matching station are kept and default to UTC.
    """
    local_s = to_local_seconds(F.col("epoch_s"), F.col("utc_offset_s"))
    return join_on_station(readings, stations).withColumns(calendar_fields(local_s))


def with_aqi_trends(readings: DataFrame) -> DataFrame:
    """Add AQI lags of 24, 48 and 72 rows, plus its 24-row rolling mean and standard deviation."""
    return with_window_columns(
        readings.transform(make_block_assigner(readings)),
        _add_aqi_trends,
        LOOKBACK_ROWS,
    )


def with_weather_trends(weather: DataFrame) -> DataFrame:
    """Add the humidity change, mean wind speed and total precipitation over the last 24 rows."""
    return with_window_columns(weather, _add_weather_trends, ROWS_PER_DAY)


def _add_targets(rows: DataFrame, window: WindowSpec) -> DataFrame:
    # A future day's mean equals the trailing mean at that day's last row, so all horizons can
    # reuse one sliding frame.
    targets = {
        name: F.lead("aqi_rolling_mean_24h", ROWS_PER_DAY * horizon).over(window)
        for horizon, name in TARGETS.items()
    }
    return rows.withColumns(
        targets | {"label_end_s": F.lead("epoch_s", MAX_LOOKAHEAD_ROWS).over(window)}
    )


def with_targets(readings: DataFrame, warm_up_rows: int = 0) -> DataFrame:
    """Add the mean AQI of the last 24 rows and, as targets, of the next three 24-row periods.

    A target requires all 24 values and is null for a station's first `warm_up_rows` rows.
    `label_end_s` is the timestamp of the last row used by any target.
    """

    def add_labels(rows: DataFrame, window: WindowSpec) -> DataFrame:
        helper_columns = {
            "_warm": F.lag("epoch_s", warm_up_rows).over(window).isNotNull(),
            "aqi_rolling_mean_24h": _rolling_24h(F.avg, "aqi", window, ROWS_PER_DAY),
        }
        return _add_targets(rows.withColumns(helper_columns), window)

    return (
        with_window_columns(
            readings,
            add_labels,
            max(warm_up_rows, ROWS_PER_DAY - 1),
            MAX_LOOKAHEAD_ROWS,
        )
        .withColumns(
            {name: F.when(F.col("_warm"), F.col(name)) for name in TARGETS.values()}
        )
        .drop("_warm")
    )


def build_model_inputs(features: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the 25 inputs for each usable reading with weather. Incomplete windows yield nulls."""
    return with_cyclical_features(
        with_window_columns(
            history_with_weather(features, weather), add_trends, LOOKBACK_ROWS
        )
    )


def build_model_inputs_since(
    features: DataFrame, weather: DataFrame, since_s: int
) -> DataFrame:
    """Run `build_model_inputs` incrementally for rows at or after `since_s`.

    Only those rows and a lookback of 72 joined rows for each of their stations are windowed.
    `weather` is read twice, so materialize it if it is expensive to compute.
    """
    epoch_s = F.col("epoch_s")
    readings = filter_usable_readings(features).select(*READING_KEY)
    history = join_weather(readings.filter(epoch_s < since_s), weather).filter(
        all_not_null(WEATHER_COLUMNS)
    )
    lookback_starts = (
        get_latest_records(history, ["station_id"], ["epoch_s"], count=LOOKBACK_ROWS)
        .groupBy("station_id")
        .agg(F.min(epoch_s).alias("_from_s"))
    )
    active_stations = (
        readings.filter(epoch_s >= since_s).select("station_id").distinct()
    )
    joined = join_on_station(
        features,
        materialize(active_stations.join(lookback_starts, "station_id", "left")),
        "inner",
    )
    required_rows = joined.filter(F.isnull("_from_s") | (epoch_s >= F.col("_from_s")))
    return build_model_inputs(required_rows, weather).filter(epoch_s >= since_s)


def build_labelled_inputs(features: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the columns of `build_model_inputs` and `with_targets` in a single pass."""

    def add_trends_and_targets(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return _add_targets(add_trends(rows, window), window)

    history = history_with_weather(features, weather)
    return with_cyclical_features(
        with_window_columns(
            history, add_trends_and_targets, LOOKBACK_ROWS, MAX_LOOKAHEAD_ROWS
        )
    )


def is_training_row() -> Column:
    """Check that no training column is null. Always false for a station's first and last 72 rows."""
    return all_not_null(TRAINING_COLUMNS)


def build_training_set(features: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the dataset of readings, inputs and targets used to train and test models."""
    return (
        build_labelled_inputs(features, weather)
        .filter(is_training_row())
        .select(*TRAINING_COLUMNS)
    )
