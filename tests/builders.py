"""Builders for small test inputs. All readings, payloads and forecasts are synthetic."""

import json
import math
import random
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumecast.schema import PAYLOAD_SCHEMA, POLLUTANTS, WEATHER_SCHEMA
from plumecast.sources.landing import LandingZone
from plumecast.sources.weather import MEASURE_ARRAYS

# 2026-10-28 00:00 UTC, chosen so that a few days of hourly data cross a month boundary.
START_S = 1_793_145_600
HOURLY_WEATHER_SCHEMA = f"station_id bigint, epoch_s bigint, {WEATHER_SCHEMA}"


def hour(index: int) -> int:
    return START_S + 3_600 * index


def moment(epoch_s: int) -> datetime:
    return datetime.fromtimestamp(epoch_s, UTC)


def to_arrow(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dicts. Missing keys become nulls."""
    return spark.createDataFrame(to_arrow(rows, schema))


def collect_sorted(df: DataFrame, *sort_columns: str) -> list[dict]:
    return (
        df.toArrow().sort_by([(name, "ascending") for name in sort_columns]).to_pylist()
    )


def write_landing_file(
    folder: Path, rows: Iterable[dict], schema: str = PAYLOAD_SCHEMA
) -> LandingZone:
    """Add a file to a landing directory atomically, as a running stream requires."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, schema), folder / "_draft")
    (folder / "_draft").rename(folder / f"{uuid.uuid4().hex}.parquet")
    return LandingZone(str(folder), schema=schema)


def make_pollutants(pm2_5: float | None, **overrides: object) -> dict:
    return dict.fromkeys(POLLUTANTS, 1.0) | {"pm2_5": pm2_5} | overrides


def make_reading(epoch_s: int, pm2_5: float | None = 10.0, **overrides: object) -> dict:
    return {"dt": epoch_s, "components": make_pollutants(pm2_5, **overrides)}


def make_payload(
    payload_id: int, body: object, station_id: int = 1, fetched_s: int = START_S
) -> dict:
    return {
        "payload_id": payload_id,
        "station_id": station_id,
        "fetched_at": moment(fetched_s),
        "payload": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_pollution_body(*readings: object) -> dict:
    return {"list": list(readings)}


def weather_hour(station_id: int, epoch_s: int, **overrides: object) -> dict:
    defaults = {
        "temperature": 20.0,
        "humidity": 50.0,
        "wind_speed": 5.0,
        "precipitation": 0.0,
    }
    return {"station_id": station_id, "epoch_s": epoch_s} | defaults | overrides


def make_weather_body(rows: list[dict]) -> dict:
    timestamps = [moment(row["epoch_s"]).strftime("%Y-%m-%dT%H:%M") for row in rows]
    arrays = {
        array: [row[name] for row in rows] for name, array in MEASURE_ARRAYS.items()
    }
    return {"hourly": {"time": timestamps} | arrays}


def make_stored_row(
    station_id: int, epoch_s: int, pm2_5: float | None = 10.0, **overrides: object
) -> dict:
    event_time = moment(epoch_s)
    return {
        "station_id": station_id,
        "epoch_s": epoch_s,
        "aqi": 50,
        **make_pollutants(pm2_5),
        "hour_of_day": event_time.hour,
        "day_of_month": event_time.day,
        "month_of_year": event_time.month,
        "day_of_week": event_time.weekday(),
        "aqi_change_rate": 0,
        "event_time": event_time,
    } | overrides


def synthetic_pm2_5(station_id: int, index: int) -> float:
    """Generate forecastable PM2.5 from a per-station baseline, a slow sine wave and small noise."""
    noise = random.Random(f"{station_id}/{index}").random()
    return round(25 * station_id + 20 * math.sin(index / 25 + station_id) + noise, 1)


def reference_aqi(pm2_5: float, breakpoints) -> int:
    """Compute the AQI in plain Python, as a reference for tests that replay rows one by one."""
    matching_bands = [band for band in breakpoints if band.low <= pm2_5 <= band.high]
    if not matching_bands:
        return 500
    pm_low, pm_high, aqi_low, aqi_high = matching_bands[0]
    return round((aqi_high - aqi_low) / (pm_high - pm_low) * (pm2_5 - pm_low) + aqi_low)
