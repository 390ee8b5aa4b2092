"""Queries that parse and validate the landed feeds and plan the next fetch requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.functions.aqi import GAPPED_BREAKPOINTS, aqi_of
from plumecast.functions.clock import instant
from plumecast.jobs.quarantine import run_quarantine
from plumecast.operators import fetch_plans
from plumecast.operators.cleaning import filter_usable_readings
from plumecast.plans.common import (
    NOW_S,
    USABLE_READINGS_SQL,
    format_each,
    comma_join,
    sql_aqi,
    sql_instant,
    sql_qualify_latest,
    sql_utc,
)
from plumecast.schema import ELEMENT_ORDER, POLLUTANTS, READING_KEY, WEATHER_COLUMNS
from plumecast.sources.dataset import Dataset
from plumecast.sources.pollution import with_answered_flag
from plumecast.sources.weather import MEASURE_ARRAYS
from plumecast.storage import create_working_folder


def _sql_parse_payloads(table: str) -> str:
    return f"SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS body FROM {table}"


def _sql_number(value: str) -> str:
    is_number = f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({value} AS DOUBLE) END"


def _sql_time(reading: str) -> str:
    is_integer = f"json_type({reading}, 'dt') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(json_extract({reading}, 'dt') AS BIGINT) END"


_SQL_POLLUTANT = _sql_number("json_extract(reading, '$.components.{0}')")
_SQL_READING = (
    f"station_id, {sql_utc('fetched_at')} AS fetched_at, {_sql_time('reading')} AS epoch_s, "
    + format_each(_SQL_POLLUTANT + " AS {0}", POLLUTANTS)
)
_SQL_ARRAY_LENGTHS_MATCH = format_each(
    "json_type(body, '$.hourly.{0}') = 'ARRAY' "
    "AND json_array_length(body, '$.hourly.{0}') = json_array_length(body, '$.hourly.time')",
    ["time", *MEASURE_ARRAYS.values()],
    " AND ",
)


def _select_weather_columns(weather_df: DataFrame) -> DataFrame:
    return weather_df.select(
        "station_id", instant(F.col("epoch_s")).alias("event_time"), *WEATHER_COLUMNS
    )


def read_pollution_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed reading from each usable poll, deduplicating repeated deliveries."""
    return Dataset(spark, data_dir).current_readings().distinct()


CURRENT_READINGS_SQL = f"""
SELECT payload_id, {_SQL_READING}
FROM (SELECT *, json_extract(body, '$.list[0]') AS reading FROM ({_sql_parse_payloads("current_payloads")}))
WHERE epoch_s IS NOT NULL
"""


def read_pollution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reading in the landed history payloads, including duplicate readings."""
    return Dataset(spark, data_dir).history_readings()


HISTORY_READINGS_SQL = f"""
WITH lists AS (
    SELECT *, json_extract(body, '$.list[*]') AS readings FROM ({_sql_parse_payloads("history_payloads")})
), elements AS (
    SELECT payload_id, station_id, fetched_at,
           unnest(readings) AS reading, unnest(range(len(readings))) AS list_index
    FROM lists
)
SELECT payload_id, list_index, {_SQL_READING} FROM elements WHERE epoch_s IS NOT NULL
"""


def read_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather row per station and hour, from the latest payload that covers it."""
    return _select_weather_columns(Dataset(spark, data_dir).hourly_weather())


HOURLY_WEATHER_SQL = f"""
WITH positions AS (
    SELECT station_id, fetched_at, payload_id,
           unnest(range(json_array_length(body, '$.hourly.time')::BIGINT)) AS list_index,
           unnest(json_extract_string(body, '$.hourly.time[*]')) AS written,
           {format_each("unnest(json_extract(body, '$.hourly.{0}[*]')) AS _{0}", MEASURE_ARRAYS.values())}
    FROM ({_sql_parse_payloads("weather_payloads")})
    WHERE {_SQL_ARRAY_LENGTHS_MATCH}
)
SELECT station_id, event_time,
       {comma_join(f"{_sql_number('_' + array)} AS {name}" for name, array in MEASURE_ARRAYS.items())}
FROM (SELECT *, try_strptime(written, '%Y-%m-%dT%H:%M') AS event_time FROM positions)
WHERE strftime(event_time, '%Y-%m-%dT%H:%M') = written
{sql_qualify_latest("station_id, event_time", ELEMENT_ORDER)}
"""


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payloads from all feeds and list them with their rejection reasons."""
    feeds = Dataset(spark, data_dir).feeds
    return run_quarantine(spark, feeds, create_working_folder(spark)).drop("payload")


QUARANTINED_PAYLOADS_SQL = f"""
WITH bodies AS (
    SELECT 'current' AS feed, *, json_extract(body, '$.list[0]') AS reading
    FROM ({_sql_parse_payloads("current_payloads")})
    UNION ALL BY NAME SELECT 'history' AS feed, * FROM ({_sql_parse_payloads("history_payloads")})
    UNION ALL BY NAME SELECT 'weather' AS feed, * FROM ({_sql_parse_payloads("weather_payloads")})
)
SELECT feed, payload_id, station_id, {sql_utc("fetched_at")} AS fetched_at,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN feed = 'weather' THEN
                CASE WHEN json_type(body, 'hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
                     WHEN ({_SQL_ARRAY_LENGTHS_MATCH}) IS NOT TRUE THEN 'ragged' END
            WHEN coalesce(json_array_length(body, 'list'), 0) = 0 THEN 'no_data'
            WHEN feed = 'history' THEN
                CASE WHEN list_count([{_sql_time("r")} FOR r IN json_extract(body, '$.list[*]')])
                          = 0 THEN 'no_time' END
            WHEN {_sql_time("reading")} IS NULL THEN 'no_time'
            WHEN {format_each(_SQL_POLLUTANT + " IS NULL", POLLUTANTS, " OR ")} THEN 'missing_pollutant'
       END AS reason
FROM bodies
WHERE reason IS NOT NULL
"""


def aqi_gapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI of each history reading using the non-contiguous ingestion breakpoints."""
    aqi = aqi_of(F.col("pm2_5"), GAPPED_BREAKPOINTS).alias("aqi")
    readings_df = Dataset(spark, data_dir).history_readings()
    return readings_df.select("payload_id", "list_index", *READING_KEY, "pm2_5", aqi)


GAPPED_AQI_SQL = f"""
SELECT payload_id, list_index, station_id, epoch_s, pm2_5, {sql_aqi(GAPPED_BREAKPOINTS)} AS aqi
FROM ({HISTORY_READINGS_SQL})
"""


def backfill_ranges(
    spark: SparkSession, data_dir: str, now_s: int = NOW_S
) -> DataFrame:
    """Generate the weekly request ranges to backfill 36 months of history for every station."""
    return fetch_plans.backfill_ranges(Dataset(spark, data_dir).stations(), now_s)


BACKFILL_RANGES_SQL = f"""
SELECT station_id, range_index, {NOW_S} - 36 * 30 * 86400 + range_index * 604800 AS range_start,
       least(range_start + 604800, {NOW_S}) AS range_end, lat, lon
FROM (SELECT *, unnest(range(ceil(36 * 30 / 7)::BIGINT)) AS range_index FROM stations)
"""


def backfill_pending_ranges(
    spark: SparkSession, data_dir: str, now_s: int = NOW_S
) -> DataFrame:
    """Return the weekly ranges with no successful response, to resume an interrupted backfill."""
    attempts_df = with_answered_flag(Dataset(spark, data_dir).history.read(spark))
    return fetch_plans.pending_ranges(
        backfill_ranges(spark, data_dir, now_s), attempts_df
    )


PENDING_RANGES_SQL = f"""
SELECT station_id, range_start, range_end, count(payload_id) AS failed_attempts,
       {sql_utc("max(fetched_at)")} AS last_attempt_at
FROM ({BACKFILL_RANGES_SQL})
LEFT JOIN ({_sql_parse_payloads("history_payloads")}) USING (station_id, range_start, range_end)
GROUP BY ALL
HAVING count(*) FILTER (json_type(body, 'list') = 'ARRAY') = 0
"""


def weather_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of weather data that training requires for each station."""
    readings_df = filter_usable_readings(Dataset(spark, data_dir).stored_features())
    return fetch_plans.weather_request_dates(readings_df)


WEATHER_REQUEST_DATES_SQL = f"""
SELECT station_id,
       strftime({sql_instant("min(epoch_s)")}, '%Y-%m-%d') AS start_date,
       strftime({sql_instant("max(epoch_s)")}, '%Y-%m-%d') AS end_date,
       max(epoch_s) // 86400 - min(epoch_s) // 86400 + 1 AS day_count
FROM ({USABLE_READINGS_SQL})
GROUP BY station_id
"""


def weather_for_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's weather for the inclusive date range of its usable readings."""
    dataset = Dataset(spark, data_dir)
    readings_df = filter_usable_readings(dataset.stored_features())
    return _select_weather_columns(
        fetch_plans.weather_for_span(dataset.hourly_weather(), readings_df)
    )


WEATHER_FOR_SPAN_SQL = f"""
SELECT station_id, event_time, {comma_join(WEATHER_COLUMNS)}
FROM ({HOURLY_WEATHER_SQL}) JOIN ({WEATHER_REQUEST_DATES_SQL}) USING (station_id)
WHERE event_time::DATE BETWEEN start_date::DATE AND end_date::DATE
"""


def serving_request_plan(
    spark: SparkSession, data_dir: str, now_s: int = NOW_S
) -> DataFrame:
    """Plan pre-forecast requests per station; each is due unless a fresh response covers it."""
    dataset = Dataset(spark, data_dir)
    history_df = dataset.history.read(spark)
    weather_df = dataset.weather.read(spark)
    return fetch_plans.serving_requests(
        dataset.stations(), history_df, weather_df, now_s
    )


def _sql_stations_with_fresh_response(feed: str, coverage_predicate: str) -> str:
    return f"""
    SELECT station_id
    FROM {feed}_payloads
    ANTI JOIN (FROM ({QUARANTINED_PAYLOADS_SQL}) WHERE feed = '{feed}') USING (payload_id)
    WHERE {sql_utc("fetched_at")} > {sql_instant(f"{NOW_S} - 3600")} AND {coverage_predicate}
    """


_SQL_COVERS_RANGE = f"range_start <= {NOW_S - 345600} AND range_end > {NOW_S - 3600}"
SERVING_REQUESTS_SQL = f"""
WITH history AS (
    {_sql_stations_with_fresh_response("history", _SQL_COVERS_RANGE)}
), weather AS (
    {_sql_stations_with_fresh_response("weather", "start_date <= '2026-10-30' AND end_date >= '2026-11-03'")}
)
SELECT station_id, lat, lon, {NOW_S - 345600}::BIGINT AS range_start, {NOW_S}::BIGINT AS range_end,
       '2026-10-30' AS start_date, '2026-11-03' AS end_date,
       station_id NOT IN (FROM history) AS history_due,
       station_id NOT IN (FROM weather) AS weather_due
FROM stations
"""
