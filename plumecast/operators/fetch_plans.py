"""Plan requests to the pollution and weather APIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumecast.functions.clock import (
    DAY_S,
    HOUR_S,
    WEEK_S,
    instant,
    period_index,
    utc_date,
)
from plumecast.operators.series import BLOCK_S
from plumecast.operators.serving import LOOKBACK_S
from plumecast.sources.pollution import check_history
from plumecast.sources.weather import check_weather

BACKFILL_MONTHS = 36
RESPONSE_TTL_S = HOUR_S
_MONTH_S = 30 * DAY_S
_REQUEST_KEY = ["station_id", "range_start", "range_end"]
# Weather timestamps have four-digit years, so time ranges can be capped at this value.
_MAX_WEATHER_EPOCH_S = 253_402_300_800


def _range_end(now_s: int) -> Column:
    return F.least(F.col("range_start") + WEEK_S, F.lit(now_s))


def backfill_ranges(
    stations: DataFrame, now_s: int, months: int = BACKFILL_MONTHS
) -> DataFrame:
    """Split the last `months` 30-day months into weekly request ranges for each station.

    Adjacent ranges share an endpoint, and the last range is clipped at `now_s`.
    """
    if months < 1:
        raise ValueError("A backfill covers at least one month")
    sequence_args = (now_s - months * _MONTH_S, now_s - 1, WEEK_S)
    range_starts = F.sequence(*(F.lit(arg).cast("long") for arg in sequence_args))
    return stations.select(
        "*", F.posexplode(range_starts).alias("range_index", "range_start")
    ).select(
        "station_id",
        F.col("range_index").cast("long"),
        "range_start",
        _range_end(now_s).alias("range_end"),
        "lat",
        "lon",
    )


def pending_ranges(ranges: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the ranges that have no `answered` attempt with exactly the same bounds."""
    attempt_summary = attempts.groupBy(*_REQUEST_KEY).agg(
        F.bool_or("answered").alias("done"),
        F.count("*").alias("failed_attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
    )
    return (
        ranges.select(*_REQUEST_KEY)
        .join(attempt_summary, _REQUEST_KEY, "left")
        .filter(~F.col("done").eqNullSafe(True))
        .fillna(0, ["failed_attempts"])
        .drop("done")
    )


def gap_ranges(
    gaps: DataFrame, stations: DataFrame, now_s: int, months: int = BACKFILL_MONTHS
) -> DataFrame:
    """Return the `backfill_ranges` that overlap a gap, with the missing hours each one covers."""
    backfill_start_s = now_s - months * _MONTH_S
    start = F.greatest(F.unix_seconds("gap_start"), F.lit(backfill_start_s))
    end = F.least(F.unix_seconds("gap_end"), F.lit(now_s))
    range_starts = F.sequence(
        start - F.pmod(start - backfill_start_s, F.lit(WEEK_S)), end - 1, F.lit(WEEK_S)
    )
    overlap_s = F.least(end, "range_end") - F.greatest(start, "range_start")
    return (
        gaps.filter(start < end)
        .withColumn("range_start", F.explode(range_starts))
        .withColumn("range_end", _range_end(now_s))
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.count("*").alias("gap_count"),
            F.ceil(F.sum(overlap_s) / HOUR_S).alias("missing_hours"),
        )
        .join(stations.select("station_id", "lat", "lon"), "station_id")
    )


def serving_requests(
    stations: DataFrame, history: DataFrame, weather: DataFrame, now_s: int
) -> DataFrame:
    """Plan each station's history and weather requests for a forecast, and flag which are due.

    `history` and `weather` are landed payloads with their request bounds. A request is not due
    if a valid response from the last hour covers it. Only fresh, covering responses are parsed.
    """
    start_s = now_s - LOOKBACK_S
    stale_cutoff_s = now_s - RESPONSE_TTL_S
    start_date = utc_date(F.lit(start_s))
    end_date = utc_date(F.lit(now_s))
    is_fresh = F.col("fetched_at") > instant(F.lit(stale_cutoff_s))
    covers_range = (F.col("range_start") <= start_s) & (
        F.col("range_end") > stale_cutoff_s
    )
    covers_dates = (F.col("start_date") <= start_date) & (F.col("end_date") >= end_date)
    responses_by_flag = {
        "history_due": check_history(history.filter(is_fresh & covers_range)),
        "weather_due": check_weather(weather.filter(is_fresh & covers_dates)),
    }
    plan = stations.select("station_id", "lat", "lon").withColumns(
        {
            "range_start": F.lit(start_s).cast("long"),
            "range_end": F.lit(now_s).cast("long"),
            "start_date": start_date.cast("string"),
            "end_date": end_date.cast("string"),
        }
    )
    for due_flag, responses in responses_by_flag.items():
        covered_stations = responses.filter(F.isnull("reason")).select(
            "station_id", F.lit(False).alias(due_flag)
        )
        plan = plan.join(covered_stations.distinct(), "station_id", "left")
    return plan.fillna(True, list(responses_by_flag))


def _station_time_ranges(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id").agg(
        F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s")
    )


def weather_request_dates(readings: DataFrame) -> DataFrame:
    """Return each station's first and last UTC reading date, formatted for the weather API."""
    start = utc_date(F.col("first_s"))
    end = utc_date(F.col("last_s"))
    return _station_time_ranges(readings).select(
        "station_id",
        start.cast("string").alias("start_date"),
        end.cast("string").alias("end_date"),
        (F.datediff(end, start) + 1).cast("long").alias("day_count"),
    )


def weather_for_span(weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Filter weather to the UTC dates from each station's first reading through its last.

    Each time range is exploded into the day-aligned blocks it overlaps. This turns the range
    join into an equi-join on (station, block), which avoids skew from any one station.
    """
    first_s, last_s = (
        F.least(bound, F.lit(_MAX_WEATHER_EPOCH_S)) for bound in ("first_s", "last_s")
    )
    epoch_s = F.col("epoch_s")
    blocks = F.sequence(period_index(first_s, BLOCK_S), period_index(last_s, BLOCK_S))
    station_blocks = _station_time_ranges(readings).withColumn(
        "block", F.explode(blocks)
    )
    join_condition = (
        (F.col("station_id") == F.col("spanned_station"))
        & (period_index(epoch_s, BLOCK_S) == F.col("block"))
        & utc_date(epoch_s).between(utc_date(first_s), utc_date(last_s))
    )
    return weather.join(
        station_blocks.withColumnRenamed("station_id", "spanned_station"),
        join_condition,
        "semi",
    )
