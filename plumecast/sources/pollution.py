"""Parse and validate pollution payloads: hourly polls of current values and historical chunks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from plumecast.functions.numeric import all_not_null
from plumecast.schema import POLLUTANTS
from plumecast.sources.bodies import with_body, with_rejection_reason

_COMPONENTS = StructType([StructField(name, DoubleType()) for name in POLLUTANTS])
_READING = StructType().add("dt", LongType()).add("components", _COMPONENTS)
POLLUTION_BODY = StructType().add("list", ArrayType(_READING))

_POLLUTANT_FIELDS = [f"reading.components.{name}" for name in POLLUTANTS]


def _reading_columns() -> list[Column | str]:
    return [
        "station_id",
        "fetched_at",
        F.col("reading.dt").alias("epoch_s"),
        *_POLLUTANT_FIELDS,
    ]


def _with_first_reading(payloads: DataFrame) -> DataFrame:
    return with_body(payloads, POLLUTION_BODY).withColumn(
        "reading", F.get("body.list", 0)
    )


def current_readings(payloads: DataFrame) -> DataFrame:
    """Return each poll's first reading if it has a timestamp. Duplicate polls are kept."""
    return (
        _with_first_reading(payloads)
        .select("payload_id", *_reading_columns())
        .filter(F.isnotnull("epoch_s"))
    )


def history_readings(payloads: DataFrame) -> DataFrame:
    """Return every timestamped reading with its `list_index`. Duplicate readings are kept."""
    return (
        with_body(payloads, POLLUTION_BODY)
        .select(
            *payloads.columns, F.posexplode("body.list").alias("list_index", "reading")
        )
        .select("payload_id", F.col("list_index").cast("long"), *_reading_columns())
        .filter(F.isnotnull("epoch_s"))
    )


def with_answered_flag(payloads: DataFrame) -> DataFrame:
    """Add `answered`: whether the response contains a list of readings, even an empty one."""
    parsed_df = with_body(payloads, POLLUTION_BODY)
    return parsed_df.select(
        *payloads.columns, F.isnotnull("body.list").alias("answered")
    )


def _has_no_readings() -> Column:
    return F.coalesce(F.array_size("body.list"), F.lit(0)) == 0


def check_current(payloads: DataFrame) -> DataFrame:
    """Validate polls for the hourly job and add a rejection `reason` (null if valid)."""
    rejection_reason = (
        F.when(_has_no_readings(), "no_data")
        .when(F.isnull("reading.dt"), "no_time")
        .when(~all_not_null(_POLLUTANT_FIELDS), "missing_pollutant")
    )
    return with_rejection_reason(_with_first_reading(payloads), rejection_reason).drop(
        "reading"
    )


def check_history(payloads: DataFrame) -> DataFrame:
    """Validate historical chunks and add a rejection `reason` (null if a chunk yields readings)."""
    rejection_reason = F.when(_has_no_readings(), "no_data").when(
        F.forall("body.list.dt", lambda dt: dt.isNull()), "no_time"
    )
    return with_rejection_reason(with_body(payloads, POLLUTION_BODY), rejection_reason)
