"""Air quality aggregations of usable readings by station, district and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumecast.functions.aqi import UNHEALTHY_AQI_THRESHOLD, category_of
from plumecast.functions.clock import (
    DAY_S,
    HOUR_S,
    hour_of_day,
    instant,
    month_start,
    period_index,
    utc_date,
)
from plumecast.functions.numeric import round_half_even
from plumecast.operators.features import with_local_calendar
from plumecast.operators.lookup import join_on_station
from plumecast.operators.series import previous_non_null, with_scans
from plumecast.operators.versions import get_latest_records
from plumecast.schema import ROWS_PER_DAY, READING_KEY

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
# The relative rank error of each percentile is at most 1 / accuracy.
PERCENTILE_ACCURACY = 1_000
# 2 ** 15 HyperLogLog registers give distinct counts a standard error of about 0.6 percent.
HLL_LG_CONFIG_K = 15


def is_unhealthy() -> Column:
    return F.col("aqi") > UNHEALTHY_AQI_THRESHOLD


def station_snapshot(readings_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return each station's latest AQI, its category and the mean of the last 24 readings."""
    latest_df = (
        get_latest_records(readings_df, ["station_id"], ["epoch_s"], count=ROWS_PER_DAY)
        .groupBy("station_id")
        .agg(
            F.max("epoch_s").alias("epoch_s"),
            F.max_by("aqi", "epoch_s").alias("aqi"),
            F.when(F.count("*") == ROWS_PER_DAY, F.avg("aqi")).alias(
                "aqi_rolling_mean_24h"
            ),
        )
    )
    return latest_df.join(stations_df, "station_id", "left").select(
        "station_id",
        "station_name",
        "district",
        "epoch_s",
        "aqi",
        category_of(F.col("aqi")).alias("category"),
        "aqi_rolling_mean_24h",
    )


def aqi_summary(readings_df: DataFrame) -> DataFrame:
    """Aggregate AQI over a cube of station and calendar month; null marks a rolled-up dimension."""
    month = F.month(utc_date(F.col("epoch_s"))).cast("long").alias("month_of_year")
    # Pre-aggregate the readings because the cube expands each input row into four.
    totals_df = readings_df.groupBy("station_id", month).agg(
        F.count("*").alias("readings"),
        F.sum("aqi").alias("total"),
        F.max("aqi").alias("peak"),
        F.count_if(is_unhealthy()).alias("unhealthy"),
    )
    reading_count = F.sum("readings")
    return totals_df.cube("station_id", "month_of_year").agg(
        reading_count.alias("reading_count"),
        (F.sum("total") / reading_count).alias("mean_aqi"),
        F.max("peak").alias("max_aqi"),
        (F.sum("unhealthy") / reading_count).alias("unhealthy_share"),
    )


def daily_aqi(readings_df: DataFrame) -> DataFrame:
    """Aggregate by station and UTC date; `peak_time` is the earliest time of the maximum AQI."""
    epoch_s = F.col("epoch_s")
    # An hour bitmask and a scalar sort key for the peak keep this to a single hash aggregation.
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day(epoch_s).cast("int"))
    peak_sort_key = F.col("aqi") * DAY_S - F.pmod(epoch_s, F.lit(DAY_S))
    return (
        readings_df.groupBy("station_id", utc_date(epoch_s).alias("reading_date"))
        .agg(
            F.count("*").alias("reading_count"),
            F.bit_count(F.bit_or(hour_bit)).cast("long").alias("hours_covered"),
            F.avg("pm2_5").alias("mean_pm2_5"),
            F.avg("aqi").alias("mean_aqi"),
            F.max("aqi").alias("max_aqi"),
            instant(F.max_by(epoch_s, peak_sort_key)).alias("peak_time"),
        )
        .withColumn("category", category_of(round_half_even(F.col("mean_aqi"))))
    )


def worst_stations_by_day(
    readings_df: DataFrame, stations_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` stations by mean AQI for each date, breaking ties by lowest station ID."""
    rank_window = Window.partitionBy("reading_date").orderBy(
        F.desc("mean_aqi"), "station_id"
    )
    return (
        daily_aqi(readings_df)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(stations_df, "station_id", "left")
        .select(
            "reading_date",
            F.col("place").cast("long"),
            "station_id",
            "station_name",
            "mean_aqi",
            "reading_count",
        )
    )


def weekly_hour_profile(readings_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Aggregate AQI by district, local weekday and local hour. Unknown districts group as null."""
    return (
        with_local_calendar(
            readings_df, stations_df.select("station_id", "district", "utc_offset_s")
        )
        .groupBy("district", "day_of_week", "hour_of_day")
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("aqi").alias("mean_aqi"),
            F.stddev_samp("aqi").alias("std_aqi"),
        )
    )


def unhealthy_episodes(readings_df: DataFrame) -> DataFrame:
    """Return one row per episode of consecutive unhealthy readings.

    Only a reading at or below the threshold ends an episode; a gap in the data does not.
    """
    epoch_s = F.col("epoch_s")
    # All rows in an episode follow the same healthy reading, so its time is the grouping key.
    scans = {
        "last_healthy_s": previous_non_null(F.when(~is_unhealthy(), epoch_s)),
        "previous_s": previous_non_null(epoch_s),
    }
    is_episode_start = F.col("previous_s").eqNullSafe(F.col("last_healthy_s"))
    gap_s = F.when(is_episode_start, 0).otherwise(epoch_s - F.col("previous_s"))
    return (
        with_scans(readings_df.select(*READING_KEY, "aqi"), scans)
        .filter(is_unhealthy())
        .groupBy("station_id", "last_healthy_s")
        .agg(
            instant(F.min(epoch_s)).alias("start_time"),
            instant(F.max(epoch_s)).alias("end_time"),
            F.count("*").alias("reading_count"),
            F.max("aqi").alias("peak_aqi"),
            F.avg("aqi").alias("mean_aqi"),
            F.max(gap_s).alias("longest_gap_s"),
        )
        .drop("last_healthy_s")
    )


def pm25_percentiles(readings_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Estimate PM2.5 percentiles per district and UTC month using mergeable sketches."""
    estimates = F.percentile_approx(
        "pm2_5", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        join_on_station(readings_df, stations_df.select("station_id", "district"))
        .groupBy("district", month_start(F.col("epoch_s")).alias("month_start"))
        .agg(
            F.count("*").alias("reading_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def reporting_coverage(features_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations and station-hours per UTC month."""

    def approx_distinct_count(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_CONFIG_K))

    epoch_s = F.col("epoch_s")
    return features_df.groupBy(month_start(epoch_s).alias("month_start")).agg(
        F.count("*").alias("stored_rows"),
        approx_distinct_count(F.col("station_id")).alias("station_count"),
        approx_distinct_count(
            F.xxhash64("station_id", period_index(epoch_s, HOUR_S))
        ).alias("station_hours"),
    )
