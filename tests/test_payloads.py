"""Test payload parsing and validation. The malformed bodies below are synthetic."""

import json
import random

import pytest

from plumecast.operators.fetch_plans import backfill_ranges, pending_ranges
from plumecast.schema import (
    HISTORY_REQUEST_SCHEMA,
    PAYLOAD_SCHEMA,
    POLLUTANTS,
    STATION_SCHEMA,
)
from plumecast.sources.landing import LandingZone
from plumecast.sources.pollution import (
    check_current,
    check_history,
    current_readings,
    history_readings,
    with_answered_flag,
)
from plumecast.sources.weather import check_weather, hourly_weather
from tests.builders import (
    START_S,
    make_df,
    hour,
    moment,
    make_payload,
    make_pollution_body,
    make_reading,
    collect_sorted,
    make_weather_body,
    weather_hour,
)

VALID_BODY = json.dumps(make_pollution_body(make_reading(100)))
INVALID_JSON_BODIES = [
    " ",
    "null",
    "5",
    '"text"',
    "<html>Bad gateway</html>",
    VALID_BODY[:-1],
    VALID_BODY[:-1] + ', "more":',
    VALID_BODY + " trailing",
    VALID_BODY + VALID_BODY,
    f"{VALID_BODY},{VALID_BODY}",
    VALID_BODY + "]}",
    VALID_BODY + ",null]} junk",
    VALID_BODY + ',null],"z":[0',
    VALID_BODY + ',{"_seal":"0"}]} junk',
    '0],"items":[null,' + VALID_BODY,
    f"[{VALID_BODY}]",
    VALID_BODY.replace('"', "'"),
    VALID_BODY.replace("10.0", "NaN"),
    VALID_BODY.replace("100", "0100"),
    VALID_BODY.replace("}]", "},]"),
]


def make_payloads_df(spark, bodies):
    return make_df(
        spark,
        (make_payload(*id_and_body) for id_and_body in enumerate(bodies)),
        PAYLOAD_SCHEMA,
    )


def collect_reasons(checked_df):
    return [row["reason"] for row in collect_sorted(checked_df, "payload_id")]


@pytest.mark.parametrize("read", [current_readings, history_readings])
def test_malformed_bodies_are_skipped_without_affecting_valid_ones(spark, read):
    actual = collect_sorted(
        read(make_payloads_df(spark, [VALID_BODY, None, "", *INVALID_JSON_BODIES])),
        "payload_id",
    )
    assert [row["payload_id"] for row in actual] == [0]


@pytest.mark.parametrize("check", [check_current, check_history, check_weather])
def test_malformed_bodies_have_same_rejection_reasons_across_feeds(spark, check):
    actual = collect_reasons(
        check(make_payloads_df(spark, [None, "", *INVALID_JSON_BODIES]))
    )
    assert actual == ["empty"] * 2 + ["not_json"] * len(INVALID_JSON_BODIES)


def test_duplicate_key_with_type_mismatch_preserves_other_fields(spark):
    def make_duplicate_key_df(body):
        return make_payloads_df(spark, ['{"x": 1, "x": 2, ' + json.dumps(body)[1:]])

    pollution_df = make_duplicate_key_df(
        make_pollution_body(make_reading(100, pm10="n/a"))
    )
    for read in (current_readings, history_readings):
        assert read(pollution_df).select("epoch_s", "pm2_5", "pm10").collect() == [
            (100, 10.0, None)
        ]
    assert collect_reasons(check_current(pollution_df)) == ["missing_pollutant"]
    assert collect_reasons(check_history(pollution_df)) == [None]
    weather_df = make_duplicate_key_df(
        make_weather_body([weather_hour(1, hour(0), humidity="n/a")])
    )
    assert collect_sorted(hourly_weather(weather_df), "epoch_s") == [
        weather_hour(1, hour(0), humidity=None)
    ]
    assert collect_reasons(check_weather(weather_df)) == [None]


def test_non_numeric_value_becomes_null_without_affecting_other_fields(spark):
    values = ["n/a", "7.5", "NaN", "", True, None, [1], {"value": 1}]
    bodies = [
        make_pollution_body(make_reading(100, -9999, pm10=value, co=2e2))
        for value in values
    ]
    actual = collect_sorted(
        current_readings(make_payloads_df(spark, bodies)), "payload_id"
    )
    expected = [-9999.0, None, 200.0, 1.0, 1.0, 1.0]
    assert [[row[name] for name in POLLUTANTS] for row in actual] == [expected] * len(
        values
    )


def test_parsing_ignores_formatting_but_is_case_sensitive(spark):
    body = (
        '\n {"x": [{}], "list": [{"components": {"PM10": 3, "pm2_5": 4}, "dt": -7}]}\t'
    )
    [row] = current_readings(
        make_payloads_df(spark, [body, VALID_BODY.replace("list", "List")])
    ).collect()
    assert (row.epoch_s, row.pm2_5, row.pm10) == (-7, 4.0, None)


def test_current_readings_uses_only_first_list_element(spark):
    bodies = [
        make_pollution_body(make_reading(1), make_reading(2)),
        make_pollution_body({}, make_reading(3)),
    ]
    assert [
        row.epoch_s
        for row in current_readings(make_payloads_df(spark, bodies)).collect()
    ] == [1]


def test_history_skips_non_integer_timestamps_and_preserves_list_index(spark):
    invalid_elements = [
        None,
        5,
        [],
        {},
        {"dt": "1"},
        {"dt": 1.0},
        {"dt": True},
        {"dt": 10**30},
    ]
    body = make_pollution_body(
        make_reading(7), *invalid_elements, {"dt": 7, "components": 3}
    )
    actual = collect_sorted(
        history_readings(make_payloads_df(spark, [body])), "list_index"
    )
    assert [(r["list_index"], r["epoch_s"], r["co"]) for r in actual] == [
        (0, 7, 1.0),
        (9, 7, None),
    ]


def generate_corrupted_copies(text, count):
    """Yield copies of `text` with one or two short substrings replaced by JSON fragments."""
    rng = random.Random(0)
    fragments = [
        "",
        "",
        *'{}[]",:.-e 7\\',
        "null",
        "true",
        "[]",
        "{}",
        '"x"',
        "},{",
        "]}",
    ]
    for _ in range(count):
        copy = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(copy))
            copy = (
                copy[:pos]
                + rng.choice(fragments)
                + copy[pos + rng.choice([0, 1, 1, 3, 9]) :]
            )
        yield copy


def parse_readings_in_python(text):
    def get_typed_field(obj, name, *types):
        value = obj.get(name) if isinstance(obj, dict) else None
        return value if type(value) in types else None

    try:
        elements = get_typed_field(json.loads(text), "list", list) or []
    except ValueError:
        return
    for index, element in enumerate(elements):
        if (epoch_s := get_typed_field(element, "dt", int)) is not None:
            components = get_typed_field(element, "components", dict)
            yield index, epoch_s, *(
                get_typed_field(components, name, int, float) for name in POLLUTANTS
            )


def test_fuzzed_bodies_match_python_reference_parser(spark):
    valid_body = json.dumps(
        {"coord": {"at": [1.5]}}
        | make_pollution_body(make_reading(100), make_reading(200))
    )
    bodies = list(generate_corrupted_copies(valid_body, 20_000))
    actual = (
        history_readings(make_payloads_df(spark, bodies))
        .drop("station_id", "fetched_at")
        .collect()
    )
    expected = {
        (id_, *row)
        for id_, body in enumerate(bodies)
        for row in parse_readings_in_python(body)
    }
    assert not [
        bodies[row[0]] for row in expected.symmetric_difference(map(tuple, actual))
    ]


def test_pollution_payload_rejection_reasons(spark):
    payloads_df = make_payloads_df(
        spark,
        [
            {"status": 429},
            {"list": {"dt": 1}},
            make_pollution_body(),
            make_pollution_body({"dt": None}, 5),
            make_pollution_body({}, make_reading(1)),
            make_pollution_body(make_reading(1, so2="n/a")),
            VALID_BODY,
        ],
    )
    shared_reasons = ["no_data", "no_data", "no_data", "no_time"]
    assert collect_reasons(check_current(payloads_df)) == [
        *shared_reasons,
        "no_time",
        "missing_pollutant",
        None,
    ]
    assert collect_reasons(check_history(payloads_df)) == [
        *shared_reasons,
        None,
        None,
        None,
    ]


def test_weather_payload_with_ragged_arrays_is_rejected(spark):
    hourly = make_weather_body([weather_hour(1, hour(0)), weather_hour(1, hour(1))])[
        "hourly"
    ]
    invalid_overrides = [
        {"precipitation": [0]},
        {"time": None},
        {"wind_speed_10m": "calm"},
    ]
    bodies = [
        {},
        {"hourly": [1]},
        *({"hourly": hourly | override} for override in invalid_overrides),
    ]
    payloads_df = make_payloads_df(spark, [*bodies, make_weather_body([])])
    assert collect_reasons(check_weather(payloads_df)) == ["no_data"] * 2 + [
        "ragged"
    ] * 3 + [None]
    assert hourly_weather(payloads_df).isEmpty()


def test_weather_timestamps_are_parsed_strictly(spark):
    timestamps = [
        "2026-10-28T00:30",
        None,
        5,
        "pending",
        "2026-02-30T05:00",
        "2026-10-28T24:00",
    ]
    timestamps += [
        "2026-10-28 01:00",
        "2026-10-28T02:00:00",
        "2026-10-28T3:00",
        "2026-10-28T04:00\n",
    ]
    body = make_weather_body([weather_hour(1, 0, humidity="55")] * len(timestamps))
    body["hourly"]["time"] = timestamps
    actual = collect_sorted(hourly_weather(make_payloads_df(spark, [body])), "epoch_s")
    assert actual == [weather_hour(1, START_S + 1_800, humidity=None)]


def test_weather_deduplication_keeps_latest_record_including_nulls(spark):
    def make_body(*temperatures):
        return make_weather_body(
            [weather_hour(1, hour(0), temperature=t) for t in temperatures]
        )

    rows = [
        make_payload(9, make_body(1), fetched_s=0),
        make_payload(1, make_body(2)),
        make_payload(2, make_body(3, None)),
    ]
    actual = collect_sorted(
        hourly_weather(make_df(spark, rows, PAYLOAD_SCHEMA)), "epoch_s"
    )
    assert actual == [weather_hour(1, hour(0), temperature=None)]


def test_landing_zone_reads_json_lines(spark, tmp_path):
    record = make_payload(1, VALID_BODY) | {"fetched_at": "2026-10-28T00:00:00Z"}
    (tmp_path / "polls.json").write_text(
        json.dumps(record) + '\n{"payload_id": 2, "cut off'
    )
    payloads_df = LandingZone(str(tmp_path), "json").read(spark)
    [row] = collect_sorted(current_readings(payloads_df), "payload_id")
    assert payloads_df.count() == 1
    assert (row["fetched_at"], row["epoch_s"], row["pm2_5"]) == (
        moment(START_S),
        100,
        10.0,
    )


@pytest.mark.parametrize(
    ("months", "count", "last_days"), [(6, 26, 5), (7, 30, 7), (36, 155, 2)]
)
def test_backfill_ranges_cover_period_without_gaps_or_overlaps(
    spark, months, count, last_days
):
    stations_df = make_df(spark, [{"station_id": 1}], STATION_SCHEMA)
    ranges = collect_sorted(
        backfill_ranges(stations_df, START_S, months), "range_index"
    )
    starts, ends = (
        [row[bound] for row in ranges] for bound in ("range_start", "range_end")
    )
    assert len(ranges) == count
    assert ends == [*starts[1:], START_S]
    assert (starts[0], starts[-1]) == (
        START_S - months * 30 * 86_400,
        START_S - last_days * 86_400,
    )


def test_range_stays_pending_until_valid_response_matches_exact_bounds(spark):
    ranges_df = spark.createDataFrame(
        [(1, 0, 10), (1, 10, 20), (1, 20, 30)],
        ["station_id", "range_start", "range_end"],
    )
    responses = [
        (0, 10, ""),
        (0, 10, '{"list":[]}'),
        (10, 20, "{}"),
        (10, 20, None),
        (20, 31, VALID_BODY),
    ]
    attempts = [
        make_payload(index, body, fetched_s=index)
        | {"range_start": start, "range_end": end}
        for index, (start, end, body) in enumerate(responses)
    ]
    pending_df = pending_ranges(
        ranges_df, with_answered_flag(make_df(spark, attempts, HISTORY_REQUEST_SCHEMA))
    )
    actual = [
        tuple(row.values())[1:] for row in collect_sorted(pending_df, "range_start")
    ]
    assert actual == [(10, 20, 2, moment(3)), (20, 30, 0, None)]
