"""Queries for each serving stage, from the latest payloads to user-facing output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.functions.alerts import DAY_LABELS, MESSAGES
from plumecast.functions.aqi import CATEGORY_COLUMNS, category_fields
from plumecast.models.registry import HoldoutMetrics, get_latest_entries
from plumecast.operators import forecasts, serving
from plumecast.plans.common import (
    NOW_S,
    SQL_CYCLICAL_FEATURES,
    SQL_WINDOWS,
    format_each,
    comma_join,
    sql_aqi,
    sql_calendar,
    sql_category,
    sql_category_fields,
    sql_instant,
    sql_alert_level,
    sql_nan_as_null,
    sql_qualify_latest,
    sql_rounded,
    sql_utc,
)
from plumecast.plans.feeds import (
    CURRENT_READINGS_SQL,
    HISTORY_READINGS_SQL,
    HOURLY_WEATHER_SQL,
)
from plumecast.schema import (
    ELEMENT_ORDER,
    HORIZONS,
    LAGS,
    MODEL_INPUTS,
    POLL_ORDER,
    POLLUTANTS,
    READING_KEY,
    WEATHER_COLUMNS,
)
from plumecast.sources.dataset import Dataset


def serving_features(
    spark: SparkSession, data_dir: str, now_s: int = NOW_S
) -> DataFrame:
    """Build live model inputs from the last four days, with partial windows and backfilled lags."""
    dataset = Dataset(spark, data_dir)
    features_df = serving.serving_features(
        dataset.history_readings(), dataset.hourly_weather(), now_s
    )
    return features_df.drop("usable_rows")


_SQL_BACK_FILLED_LAG = (
    "(first(back_{0} IGNORE NULLS) OVER onwards)::DOUBLE AS aqi_lag_{0}h"
)
SERVING_FEATURES_SQL = f"""
WITH recent AS (
    SELECT *, {sql_aqi()} AS aqi, {sql_instant()} AS event_time, {sql_calendar()}
    FROM ({HISTORY_READINGS_SQL})
    WHERE epoch_s BETWEEN {NOW_S} - 4 * 86400 AND {NOW_S}
    {sql_qualify_latest("station_id, epoch_s", ELEMENT_ORDER)}
), windowed AS (
    SELECT *, {SQL_CYCLICAL_FEATURES}, {format_each("lag(aqi, {0}) OVER series AS back_{0}", LAGS)},
           coalesce(aqi - lag(aqi) OVER series, 0) AS aqi_change_rate,
           avg(aqi) OVER last_day AS aqi_rolling_mean_24h,
           coalesce(stddev_samp(aqi) OVER last_day, 0) AS aqi_rolling_std_24h,
           coalesce(humidity - lag(humidity, 24) OVER series, 0) AS humidity_change_24h,
           avg(wind_speed) OVER last_day AS wind_speed_rolling_mean_24h,
           sum(precipitation) OVER last_day AS precipitation_sum_24h
    FROM recent JOIN ({HOURLY_WEATHER_SQL}) USING (station_id, event_time)
    WHERE {format_each("{} IS NOT NULL", [*POLLUTANTS, *WEATHER_COLUMNS], " AND ")}
    {SQL_WINDOWS}
), filled AS (
    SELECT *, {format_each(_SQL_BACK_FILLED_LAG, LAGS)}
    FROM windowed
    {SQL_WINDOWS}, onwards AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT {comma_join(serving.SERVING_COLUMNS)} FROM filled
"""


def latest_feature_row(
    spark: SparkSession, data_dir: str, now_s: int = NOW_S
) -> DataFrame:
    """Return each station's latest feature row, with a flag for whether it can be scored."""
    dataset = Dataset(spark, data_dir)
    return serving.latest_feature_rows(
        dataset.history_readings(), dataset.hourly_weather(), now_s
    )


LATEST_FEATURE_ROWS_SQL = f"""
SELECT station_id, epoch_s, event_time, {comma_join(MODEL_INPUTS)},
       count(*) OVER (PARTITION BY station_id) AS usable_rows, usable_rows >= 73 AS scorable
FROM ({SERVING_FEATURES_SQL}) {sql_qualify_latest("station_id", ["epoch_s"])}
"""


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's current AQI and category from its latest poll."""
    return serving.current_conditions(Dataset(spark, data_dir).current_readings())


CURRENT_CONDITIONS_SQL = f"""
SELECT station_id, epoch_s, pm2_5, {sql_aqi()} AS aqi, {sql_category_fields("aqi")}
FROM ({CURRENT_READINGS_SQL})
WHERE pm2_5 IS NOT NULL
{sql_qualify_latest("station_id", POLL_ORDER)}
"""


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored AQI with its health category, marker and colours."""
    features_df = Dataset(spark, data_dir).stored_features()
    return features_df.select(*READING_KEY, "aqi").withColumns(
        category_fields(F.col("aqi"))
    )


AQI_CATEGORIES_SQL = f"""
SELECT station_id, epoch_s, aqi, {sql_category_fields("aqi")} FROM stored_features
"""


def forecast_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per forecast run and horizon, with the rounded AQI, day label and category."""
    return forecasts.forecast_cards(Dataset(spark, data_dir).forecast_runs()).select(
        "run_id",
        "horizon",
        "station_id",
        "day_label",
        "forecast_aqi",
        *CATEGORY_COLUMNS,
    )


_ROUNDED_RUNS_SQL = f"""
SELECT DISTINCT run_id, station_id, [{format_each(sql_rounded("pred_day{0}"), HORIZONS)}] AS forecasts
FROM forecast_runs
"""
FORECAST_CARDS_SQL = f"""
SELECT run_id, horizon, station_id, {DAY_LABELS}[horizon] AS day_label,
       forecasts[horizon] AS forecast_aqi, {sql_category_fields("forecast_aqi")}
FROM (SELECT *, unnest(range(1, 4)) AS horizon FROM ({_ROUNDED_RUNS_SQL}))
"""


def health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health alert for each forecast run, based on the day with the highest AQI."""
    return forecasts.with_alerts(Dataset(spark, data_dir).forecast_runs()).select(
        "run_id",
        "station_id",
        "worst_day",
        "worst_aqi",
        "category",
        "alert_level",
        "message",
    )


_SQL_DETAILS = f"category, lower({DAY_LABELS}[worst_day]), worst_aqi"
HEALTH_ALERTS_SQL = f"""
SELECT run_id, station_id,
       (CASE worst_aqi {format_each("WHEN forecasts[{0}] THEN {0}", HORIZONS, " ")} END)::BIGINT
           AS worst_day,
       worst_aqi, {sql_category("worst_aqi")} AS category, {sql_alert_level("worst_aqi")} AS alert_level,
       CASE alert_level WHEN 'error' THEN printf($${MESSAGES["error"]}$$, {_SQL_DETAILS})
                        WHEN 'warning' THEN printf($${MESSAGES["warning"]}$$, {_SQL_DETAILS})
                        WHEN 'success' THEN $${MESSAGES["success"]}$$ END AS message
FROM (
    SELECT *, CASE WHEN list_count(forecasts) = 3 THEN list_max(forecasts) END AS worst_aqi
    FROM ({_ROUNDED_RUNS_SQL})
)
"""


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registry entry per horizon, with the first horizon's feature columns."""
    return get_latest_entries(Dataset(spark, data_dir).model_registry()).select(
        "horizon",
        "model_name",
        "model_version",
        "registered_at",
        *HoldoutMetrics._fields,
        F.col("shared_inputs").alias("feature_columns"),
    )


LATEST_MODELS_SQL = f"""
WITH latest AS (FROM model_registry {sql_qualify_latest("model_name", ["model_version", "entry_id"])})
SELECT horizon, model_name, model_version, {sql_utc("registered_at")} AS registered_at,
       {format_each(sql_nan_as_null("{0}") + " AS {0}", HoldoutMetrics._fields)},
       (SELECT feature_columns FROM latest WHERE model_name = 'aqi_day1') AS feature_columns
FROM (SELECT horizon, 'aqi_day' || horizon AS model_name FROM range(1, 4) horizons(horizon))
LEFT JOIN latest USING (model_name)
"""
