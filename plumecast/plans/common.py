"""Shared helpers for the predefined queries: the export timestamp and SQL building blocks."""

from collections.abc import Iterable, Sequence

from plumecast.functions.aqi import (
    CATEGORIES,
    CATEGORY_COLUMNS,
    CONTIGUOUS_BREAKPOINTS,
    AqiBreakpoint,
)
from plumecast.schema import CALENDAR_COLUMNS, POLLUTANTS
from plumecast.sources.dataset import Dataset
from plumecast.sources.feature_store import FeatureTable
from plumecast.storage import create_working_folder

# 2026-11-03 12:00 UTC, used as the current time so that query results are reproducible.
NOW_S = 1_793_707_200


def restore_feature_table(dataset: Dataset) -> FeatureTable:
    """Load the exported features into a feature table in a new working folder."""
    return FeatureTable(dataset.spark, create_working_folder(dataset.spark)).load(
        dataset.stored_features()
    )


def format_each(template: str, values: Iterable[object], separator: str = ", ") -> str:
    return separator.join(template.format(value) for value in values)


def comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)


def sql_aqi(breakpoints: Sequence[AqiBreakpoint] = CONTIGUOUS_BREAKPOINTS) -> str:
    when_clauses = " ".join(
        f"WHEN pm2_5 BETWEEN {pm_low}e0 AND {pm_high}e0 "
        f"THEN ({aqi_high - aqi_low}e0 / ({pm_high}e0 - {pm_low}e0)) * (pm2_5 - {pm_low}e0) + {aqi_low}"
        for pm_low, pm_high, aqi_low, aqi_high in breakpoints
    )
    return (
        f"round_even(CASE {when_clauses} WHEN NOT isnan(pm2_5) THEN 500 END, 0)::BIGINT"
    )


def sql_category(aqi: str, field: str = "category") -> str:
    when_clauses = " ".join(
        f"WHEN {aqi} <= {category.up_to} THEN '{getattr(category, field)}'"
        for category in CATEGORIES[:-1]
    )
    return f"CASE {when_clauses} WHEN {aqi} IS NOT NULL THEN '{getattr(CATEGORIES[-1], field)}' END"


def sql_category_fields(aqi: str) -> str:
    return comma_join(
        f"{sql_category(aqi, field)} AS {field}" for field in CATEGORY_COLUMNS
    )


def sql_instant(epoch_s: str = "epoch_s") -> str:
    return f"make_timestamp(({epoch_s})::BIGINT * 1000000)"


def sql_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def sql_calendar(epoch_s: str = "epoch_s") -> str:
    timestamp = sql_instant(epoch_s)
    return (
        f"hour({timestamp}) AS hour_of_day, day({timestamp}) AS day_of_month, "
        f"month({timestamp}) AS month_of_year, isodow({timestamp}) - 1 AS day_of_week"
    )


def sql_denoise(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def sql_nan_as_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def sql_rounded(value: str) -> str:
    return f"round_even({sql_nan_as_null(value)}, 0)::BIGINT"


def sql_alert_level(max_aqi: str) -> str:
    return (
        f"CASE WHEN {max_aqi} > 150 THEN 'error' WHEN {max_aqi} > 100 THEN 'warning' "
        f"WHEN {max_aqi} IS NOT NULL THEN 'success' END"
    )


def sql_correlation(left: str, right: str) -> str:
    has_variance = f"min({left}) < max({left}) AND min({right}) < max({right})"
    return f"CASE WHEN {has_variance} THEN corr({left}, {right}) END"


def sql_qualify_latest(partition_by: str, order_cols: Iterable[str]) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {format_each('{} DESC', order_cols)}) = 1"


SQL_CYCLICAL_FEATURES = comma_join(
    f"{sql_denoise(f'{trig_fn}(2 * pi() * {cycle_fraction})')} AS {unit}_{trig_fn}"
    for unit, cycle_fraction in (
        ("month", "month_of_year / 12"),
        ("hour", "hour_of_day / 24"),
    )
    for trig_fn in ("sin", "cos")
)
SQL_POLLUTANTS = format_each(sql_nan_as_null("{0}") + " AS {0}", POLLUTANTS)
SQL_FEATURE_ROW = (
    f"station_id, epoch_s, aqi, {SQL_POLLUTANTS}, {comma_join(CALENDAR_COLUMNS)}, aqi_change_rate, "
    f"{sql_utc('event_time')} AS event_time"
)
SQL_WINDOWS = """
WINDOW series AS (PARTITION BY station_id ORDER BY epoch_s),
       last_day AS (series ROWS 23 PRECEDING),
       day1 AS (series ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING),
       day2 AS (series ROWS BETWEEN 25 FOLLOWING AND 48 FOLLOWING),
       day3 AS (series ROWS BETWEEN 49 FOLLOWING AND 72 FOLLOWING)
"""
USABLE_READINGS_SQL = f"""
SELECT station_id, epoch_s, {sql_aqi()} AS aqi, {SQL_POLLUTANTS}, {comma_join(CALENDAR_COLUMNS)}
FROM stored_features
WHERE epoch_s > 1700000010 AND pm2_5 > 0 AND NOT isnan(pm2_5)
"""
