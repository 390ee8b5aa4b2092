"""Full test exports. All data, including the corrupted payloads, is synthetic."""

import json
import random
from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq

from plumecast import schema
from plumecast.plans.common import NOW_S
from tests.builders import (
    write_landing_file,
    moment,
    make_payload,
    make_pollution_body,
    make_reading,
    make_stored_row,
    make_weather_body,
    weather_hour,
)

SCHEMAS = {
    "stations": schema.STATION_SCHEMA,
    "current_payloads": schema.PAYLOAD_SCHEMA,
    "history_payloads": schema.HISTORY_REQUEST_SCHEMA,
    "weather_payloads": schema.WEATHER_REQUEST_SCHEMA,
    "stored_features": schema.FEATURE_SCHEMA,
    "staged_features": schema.UPLOAD_SCHEMA,
    "forecast_runs": schema.FORECAST_RUN_SCHEMA,
    "model_registry": schema.REGISTRY_SCHEMA,
}
NAN = float("nan")
BUSY, SPARSE, CONSTANT, SHORT, UNLISTED = STATIONS = (1, 2, 3, 4, -5)


def write_export(export_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a directory of two Parquet files. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        for part in range(2):
            write_landing_file(
                export_dir / f"{name}.parquet",
                tables.get(name, [])[part::2],
                table_schema,
            )
    return str(export_dir)


def split_into_batches(
    data_dir: str, table: str, order_by: Sequence[str] = (), num_batches: int = 3
) -> list[tuple]:
    """Split a table into up to `num_batches` batches, sorted by `order_by` or else shuffled."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    rows.sort(key=repr)
    random.Random(0).shuffle(rows)
    rows.sort(key=lambda row: [row[name] for name in order_by])
    return list(batched(rows, len(rows) // num_batches + 1))


def _past_timestamps(count: int, step_hours: int = 1) -> list[int]:
    return [NOW_S - 3_600 * step_hours * i for i in range(count)]


class EdgeCaseExport:
    """Generate tables with ties, duplicates and gaps for busy, sparse and other station types."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.times = {
            BUSY: _past_timestamps(1_600),
            SPARSE: _past_timestamps(220, step_hours=131),
            CONSTANT: _past_timestamps(170),
            SHORT: _past_timestamps(145),
            UNLISTED: _past_timestamps(300),
        }

    def tables(self) -> dict[str, list[dict]]:
        return {name: getattr(self, name)() for name in SCHEMAS}

    def _seldom(self, default: object, *edge_cases: object) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.04 else default
        )

    def _pm2_5(self, *edge_cases: object) -> object:
        value = round(self.random.uniform(1, 120), 2)
        return self._seldom(value, None, 0, -9999.0, 12.05, 35.45, 900.0, *edge_cases)

    def _reading(self, epoch_s: int) -> object:
        reading = make_reading(
            epoch_s, self._pm2_5("n/a", "7.5", True), co=self._seldom(3, None, [1])
        )
        return self._seldom(
            reading, None, 5, {"dt": epoch_s}, reading | {"dt": str(epoch_s)}
        )

    def _delivered(self, payload_id: int, body: dict, station_id: int) -> dict:
        text = json.dumps(body)
        malformed_bodies = (
            None,
            "",
            " ",
            text[:-1],
            text + "}",
            f"[{text}]",
            "{}",
            '{"list": []}',
        )
        fetched_s = NOW_S + self.random.randrange(3)
        return make_payload(
            payload_id, self._seldom(text, *malformed_bodies), station_id, fetched_s
        )

    def _ids(self, count: int) -> list[int]:
        return self.random.sample(range(-count, count), count)

    def _station(self) -> int:
        return self.random.choice([BUSY, BUSY, BUSY, *STATIONS, 77])

    def stations(self) -> list[dict]:
        coords = {"lat": 1.5, "lon": -2.5}
        return [
            coords | {"station_id": BUSY, "district": "North", "utc_offset_s": 20_700},
            coords
            | {"station_id": SPARSE, "district": "north ", "utc_offset_s": -39_600},
            coords | {"station_id": CONSTANT, "station_name": " Mäst "},
            coords | {"station_id": SHORT, "district": "North", "station_name": ""},
            coords | {"station_id": 99},
        ]

    def stored_features(self) -> list[dict]:
        clean_rows = [
            make_stored_row(CONSTANT, time, 60.0, aqi=153)
            for time in self.times[CONSTANT]
        ]
        clean_rows += [
            make_stored_row(SHORT, time, 1.0 + time % 97) for time in self.times[SHORT]
        ]
        keys = [
            (id_, time)
            for id_ in (BUSY, SPARSE, UNLISTED)
            for time in self.times[id_][3:]
        ]
        keys += [(BUSY, time + 1) for time in self.times[BUSY][3:500]]
        keys += [(UNLISTED, time) for time in (-1, 0, 1_700_000_010, 1_700_000_011)]
        return clean_rows + [
            make_stored_row(
                *key, self._pm2_5(NAN), aqi=self._seldom(key[1] % 313, None, 500)
            )
            | self._seldom({}, {"o3": NAN}, {"hour_of_day": None}, {"event_time": None})
            for key in keys
        ]

    def current_payloads(self) -> list[dict]:
        times = [*_past_timestamps(40), NOW_S - 17, NOW_S - 90 * 86_400]
        rows = [
            self._delivered(
                id_,
                make_pollution_body(self._reading(self.random.choice(times))),
                self._station(),
            )
            for id_ in self._ids(700)
        ]
        return rows + rows[:40] + rows[:1] * 300

    def history_payloads(self) -> list[dict]:
        last_range = {"range_start": NOW_S - 2 * 86_400, "range_end": NOW_S}
        times = [*_past_timestamps(100), NOW_S, NOW_S + 3_600]
        return [
            self._delivered(
                id_, make_pollution_body(*map(self._reading, times)), self._station()
            )
            | last_range
            for id_ in self._ids(40)
        ]

    def weather_payloads(self) -> list[dict]:
        def make_random_hour(station_id: int, epoch_s: int) -> dict:
            humidity = self._seldom(self.random.randrange(100), None, "55")
            return weather_hour(
                station_id,
                epoch_s,
                humidity=humidity,
                precipitation=self._seldom(0.0, 0.1, 2.7),
            )

        def make_body(station_id: int) -> dict:
            make_hour = (
                weather_hour if station_id in (CONSTANT, SHORT) else make_random_hour
            )
            times = self.times[station_id]
            return make_weather_body(
                [make_hour(station_id, time) for time in times + times[:5]]
            )

        ragged_body = {"hourly": make_body(SHORT)["hourly"] | {"precipitation": []}}
        rows = [
            self._delivered(id_, make_body(station_id), station_id)
            for id_, station_id in enumerate(STATIONS * 3)
        ]
        return [
            *rows,
            make_payload(100, ragged_body, SHORT, NOW_S + 9),
            make_payload(101, {"hourly": []}),
        ]

    def staged_features(self) -> list[dict]:
        times = [*_past_timestamps(6), self.times[BUSY][800], NOW_S + 3_600]
        return [
            make_stored_row(
                self._station(),
                self.random.choice(times),
                self._seldom(60.0, None, NAN),
            )
            | {
                "aqi": self.random.choice([153, 153, None]),
                "upload_id": id_,
                "batch_id": id_ % 7,
            }
            | {"uploaded_at": moment(NOW_S - 86_400 + self.random.randrange(-1, 2))}
            | self._seldom({}, {"station_id": None}, {"epoch_s": None})
            for id_ in self._ids(400)
        ]

    def forecast_runs(self) -> list[dict]:
        def make_run(run_id: int) -> dict:
            row = {
                "run_id": run_id,
                "station_id": self._station(),
                "issued_at": moment(NOW_S - self.random.randrange(3)),
                "origin_s": self.random.choice(_past_timestamps(200)),
            }
            for horizon in schema.HORIZONS:
                prediction = self.random.choice([20.0, 100.5, 101.5, 150.5, 151.5])
                row[f"pred_day{horizon}"] = self._seldom(prediction, None, NAN, -3.5)
                row[f"version_day{horizon}"] = self._seldom(
                    self.random.randrange(1, 5), None
                )
            return row

        rows = [make_run(run_id) for run_id in self._ids(400)]
        return rows + rows[:30]

    def model_registry(self) -> list[dict]:
        entries = [("aqi_day1", 1, 0.0), ("aqi_day1", 2, 9.5), ("aqi_day1", 3, NAN)]
        entries += [("AQI_DAY1", 9, 1.0), ("aqi_day2 ", 1, 1.0), ("aqi_day3", 2, None)]
        return [
            {
                "entry_id": -id_,
                "model_name": name,
                "model_version": version,
                "rmse": rmse,
            }
            | {"registered_at": moment(NOW_S - id_), "feature_columns": [name, "aqi"]}
            for id_, (name, version, rmse) in enumerate(entries)
        ]
