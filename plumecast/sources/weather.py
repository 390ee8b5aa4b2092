"""Parse and validate weather payloads: a timestamp array plus one parallel array per measure."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from plumecast.operators.lookup import filter_to_reading_range
from plumecast.operators.versions import get_latest_records
from plumecast.schema import ELEMENT_ORDER, POLL_ORDER, READING_KEY
from plumecast.sources.bodies import evaluate_once, with_body, with_rejection_reason

# Maps output column names to array names in the weather API response.
MEASURE_ARRAYS = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "wind_speed": "wind_speed_10m",
    "precipitation": "precipitation",
}

_HOURLY = StructType(
    [StructField("time", ArrayType(StringType()))]
    + [StructField(array, ArrayType(DoubleType())) for array in MEASURE_ARRAYS.values()]
)
WEATHER_BODY = StructType().add("hourly", _HOURLY)

_TIME_FORM = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def parse_weather_time(text: Column) -> Column:
    """Parse a UTC timestamp like `2026-10-29T07:00` to epoch seconds; null for any other input."""
    timestamp = F.concat(text, F.lit(":00Z")).try_cast("timestamp_ltz")
    return F.when(text.rlike(_TIME_FORM), F.unix_seconds(timestamp))


def _array_lengths_match() -> Column:
    expected_size = F.array_size("body.hourly.time")
    size_checks = (
        F.array_size(f"body.hourly.{array}") == expected_size
        for array in MEASURE_ARRAYS.values()
    )
    return F.coalesce(reduce(operator.and_, size_checks), F.lit(False))


def weather_reports(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one row per valid timestamp. Overlapping hours are not deduplicated."""
    zipped_hours = F.arrays_zip(
        *(F.col(f"body.hourly.{name}").alias(name) for name in _HOURLY.names)
    )
    return (
        with_body(payloads, WEATHER_BODY)
        .filter(_array_lengths_match())
        .select(
            "station_id",
            *POLL_ORDER,
            F.posexplode(zipped_hours).alias("list_index", "hour"),
        )
        .select(
            "station_id",
            evaluate_once(parse_weather_time(F.col("hour.time"))).alias("epoch_s"),
            *POLL_ORDER,
            F.col("list_index").cast("long"),
            *(
                F.col("hour")[array].alias(name)
                for name, array in MEASURE_ARRAYS.items()
            ),
        )
        .filter(F.isnotnull("epoch_s"))
    )


def hourly_weather(
    payloads: DataFrame, for_readings: DataFrame | None = None
) -> DataFrame:
    """Return the latest report for each station and `epoch_s`, preserving any nulls in it.

    Hours outside a station's time range in `for_readings` cannot join to those readings, so they
    are filtered out before the sort and shuffle.
    """
    reports = weather_reports(payloads)
    reports = (
        reports
        if for_readings is None
        else filter_to_reading_range(reports, for_readings)
    )
    return get_latest_records(reports, READING_KEY, ELEMENT_ORDER).drop(*ELEMENT_ORDER)


def check_weather(payloads: DataFrame) -> DataFrame:
    """Validate weather payloads and add a rejection `reason` (null if valid)."""
    rejection_reason = F.when(F.isnull("body.hourly"), "no_data").when(
        ~_array_lengths_match(), "ragged"
    )
    return with_rejection_reason(with_body(payloads, WEATHER_BODY), rejection_reason)
