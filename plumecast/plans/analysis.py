"""Exploratory queries over the stored history: summaries, patterns and correlations."""

from pyspark.sql import DataFrame, SparkSession

from plumecast.models.clusters import cluster_profiles, daily_profiles
from plumecast.operators import correlations, summaries
from plumecast.operators.cleaning import filter_usable_readings
from plumecast.plans.common import (
    SQL_WINDOWS,
    USABLE_READINGS_SQL,
    format_each,
    comma_join,
    sql_calendar,
    sql_category,
    sql_correlation,
    sql_instant,
    sql_qualify_latest,
)
from plumecast.plans.training import TRAINING_SET_SQL, training_set
from plumecast.schema import MODEL_INPUTS, TARGETS
from plumecast.sources.dataset import Dataset


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_readings(Dataset(spark, data_dir).stored_features())


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stations()


def station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest clean AQI, its category and the mean of the last 24 readings."""
    return summaries.station_snapshot(
        _readings(spark, data_dir), _stations(spark, data_dir)
    )


STATION_SNAPSHOT_SQL = f"""
SELECT station_id, station_name, district, epoch_s, aqi, {sql_category("aqi")} AS category,
       CASE WHEN count(*) OVER last_day = 24 THEN avg(aqi) OVER last_day END AS aqi_rolling_mean_24h
FROM ({USABLE_READINGS_SQL}) LEFT JOIN stations USING (station_id)
{SQL_WINDOWS}
{sql_qualify_latest("station_id", ["epoch_s"])}
"""


def aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI and the share of unhealthy readings overall, by month and by station."""
    return summaries.aqi_summary(_readings(spark, data_dir))


AQI_SUMMARY_SQL = f"""
SELECT station_id, month_of_year, count(*) AS reading_count, avg(aqi) AS mean_aqi,
       max(aqi) AS max_aqi, avg((aqi > 150)::INTEGER) AS unhealthy_share
FROM (SELECT station_id, aqi, {sql_calendar()} FROM ({USABLE_READINGS_SQL}))
GROUP BY CUBE (station_id, month_of_year)
HAVING count(*) > 0
"""


def daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AQI by station and day."""
    return summaries.daily_aqi(_readings(spark, data_dir))


DAILY_AQI_SQL = f"""
SELECT station_id, {sql_instant()}::DATE AS reading_date, count(*) AS reading_count,
       count(DISTINCT epoch_s // 3600) AS hours_covered, avg(pm2_5) AS mean_pm2_5,
       avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
       {sql_instant("first(epoch_s ORDER BY aqi DESC, epoch_s)")} AS peak_time,
       {sql_category("round_even(mean_aqi, 0)")} AS category
FROM ({USABLE_READINGS_SQL})
GROUP BY station_id, reading_date
"""


def worst_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest mean AQI for each day."""
    return summaries.worst_stations_by_day(
        _readings(spark, data_dir), _stations(spark, data_dir)
    )


WORST_STATIONS_SQL = f"""
SELECT reading_date,
       row_number() OVER (PARTITION BY reading_date ORDER BY mean_aqi DESC, station_id) AS place,
       station_id, station_name, mean_aqi, reading_count
FROM ({DAILY_AQI_SQL}) LEFT JOIN stations USING (station_id)
QUALIFY place <= 10
"""


def weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's AQI profile by local weekday and hour."""
    return summaries.weekly_hour_profile(
        _readings(spark, data_dir), _stations(spark, data_dir)
    )


LOCAL_READINGS_SQL = f"""
SELECT station_id, district, aqi, {sql_calendar("epoch_s + coalesce(utc_offset_s, 0)")}
FROM ({USABLE_READINGS_SQL}) LEFT JOIN stations USING (station_id)
"""
WEEKLY_HOUR_PROFILE_SQL = f"""
SELECT district, day_of_week, hour_of_day, count(*) AS reading_count, avg(aqi) AS mean_aqi,
       stddev_samp(aqi) AS std_aqi
FROM ({LOCAL_READINGS_SQL})
GROUP BY district, day_of_week, hour_of_day
"""


def unhealthy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's episodes of consecutive readings above the unhealthy AQI threshold."""
    return summaries.unhealthy_episodes(_readings(spark, data_dir))


UNHEALTHY_EPISODES_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (aqi <= 150) OVER series AS episode
    FROM ({USABLE_READINGS_SQL}) {SQL_WINDOWS}
), spaced AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY station_id, episode ORDER BY epoch_s) AS gap
    FROM numbered
    WHERE aqi > 150
)
SELECT station_id, {sql_instant("min(epoch_s)")} AS start_time,
       {sql_instant("max(epoch_s)")} AS end_time, count(*) AS reading_count,
       max(aqi) AS peak_aqi, avg(aqi) AS mean_aqi, coalesce(max(gap), 0) AS longest_gap_s
FROM spaced
GROUP BY station_id, episode
"""


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each model input and each forecast target."""
    return correlations.input_target_correlation(training_set(spark, data_dir))


INPUT_TARGET_CORRELATION_SQL = f"""
WITH targets AS (
    SELECT *, unnest(range(1, 4)) AS horizon, unnest([{comma_join(TARGETS.values())}]) AS target
    FROM ({TRAINING_SET_SQL})
), pairs AS (
    SELECT horizon, target, unnest({MODEL_INPUTS}) AS feature_name,
           unnest([{format_each("{}::DOUBLE", MODEL_INPUTS)}]) AS feature
    FROM targets
)
SELECT feature_name, horizon, count(*) AS row_count,
       {sql_correlation("feature", "target")} AS correlation
FROM pairs
GROUP BY feature_name, horizon
"""


def aqi_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's AQI autocorrelation, whose decay limits the forecast horizon."""
    return correlations.aqi_autocorrelation(_readings(spark, data_dir))


AQI_AUTOCORRELATION_SQL = f"""
WITH lagged AS (
    SELECT station_id, aqi, [{format_each("lag(aqi, {}) OVER series", (1, 24, 48, 72))}] AS pasts
    FROM ({USABLE_READINGS_SQL}) {SQL_WINDOWS}
)
SELECT station_id, lag_rows, count(*) AS pair_count, {sql_correlation("aqi", "past")} AS correlation
FROM (SELECT *, unnest([1, 24, 48, 72])::BIGINT AS lag_rows, unnest(pasts) AS past FROM lagged)
WHERE past IS NOT NULL
GROUP BY station_id, lag_rows
"""


def pm25_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper PM2.5 percentiles per district and month."""
    return summaries.pm25_percentiles(
        _readings(spark, data_dir), _stations(spark, data_dir)
    )


def reporting_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stations and station-hours stored for each month."""
    return summaries.reporting_coverage(Dataset(spark, data_dir).stored_features())


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by daily AQI profile; each cluster could share a model."""
    return cluster_profiles(
        daily_profiles(_readings(spark, data_dir), _stations(spark, data_dir))
    )
