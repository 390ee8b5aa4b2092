"""Derive dates and calendar fields from epoch seconds.

All values are computed arithmetically, so they do not depend on the session time zone.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumecast.functions.numeric import snap_to_zero

HOUR_S = 3_600
DAY_S = 86_400
WEEK_S = 7 * DAY_S

_MAX_TIMESTAMP_S = (2**63 - 1) // 1_000_000


def _null_if_out_of_range(epoch_s: Column) -> Column:
    """Return null outside the timestamp range, so that one invalid reading cannot fail a job."""
    return F.when(epoch_s.between(-_MAX_TIMESTAMP_S, _MAX_TIMESTAMP_S), epoch_s)


def period_index(epoch_s: Column, period_s: int) -> Column:
    """Return the number of whole periods since the Unix epoch, negative for earlier times."""
    return F.floor(epoch_s / period_s)


def instant(epoch_s: Column) -> Column:
    return F.timestamp_seconds(_null_if_out_of_range(epoch_s))


def utc_date(epoch_s: Column) -> Column:
    return F.date_from_unix_date(
        period_index(_null_if_out_of_range(epoch_s), DAY_S).cast("int")
    )


def month_start(epoch_s: Column) -> Column:
    return F.trunc(utc_date(epoch_s), "month")


def hour_of_day(epoch_s: Column) -> Column:
    return period_index(F.pmod(epoch_s, F.lit(DAY_S)), HOUR_S)


def to_local_seconds(epoch_s: Column, utc_offset_s: Column) -> Column:
    """Shift epoch seconds by the UTC offset to get local time. A null offset means UTC."""
    return epoch_s + F.coalesce(utc_offset_s, F.lit(0))


def calendar_fields(epoch_s: Column) -> dict[str, Column]:
    """Return hour (0-based), day and month (1-based) and weekday (Monday is 0) columns."""
    date = utc_date(epoch_s)
    return {
        "hour_of_day": hour_of_day(epoch_s),
        "day_of_month": F.dayofmonth(date).cast("long"),
        "month_of_year": F.month(date).cast("long"),
        "day_of_week": F.weekday(date).cast("long"),
    }


def cyclical_fields(month: Column, hour: Column) -> dict[str, Column]:
    """Encode month and hour as sine/cosine features, so that December is adjacent to January."""
    angles = {"month": math.tau * month / 12, "hour": math.tau * hour / 24}
    return {
        f"{unit}_{name}": snap_to_zero(trig_fn(angle))
        for unit, angle in angles.items()
        for name, trig_fn in (("sin", F.sin), ("cos", F.cos))
    }
