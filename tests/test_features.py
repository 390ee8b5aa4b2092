"""Test training and serving features on time series with hand-computable expected values."""

import math

import pytest
from pyspark.sql import functions as F

from plumecast.operators import cleaning, features
from plumecast.operators.split import chronological_split
from plumecast.operators.summaries import unhealthy_episodes
from plumecast.schema import FEATURE_SCHEMA, LAGS, PAYLOAD_SCHEMA, TARGETS
from plumecast.sources.pollution import current_readings, history_readings
from tests.builders import (
    HOURLY_WEATHER_SCHEMA,
    make_df,
    hour,
    make_payload,
    make_pollution_body,
    make_reading,
    collect_sorted,
    make_stored_row,
    synthetic_pm2_5,
    weather_hour,
)
from tests.compare import assert_same_rows


def make_features_df(spark, rows):
    return make_df(spark, rows, FEATURE_SCHEMA)


def make_weather_df(spark, rows):
    weather_rows = (weather_hour(row["station_id"], row["epoch_s"]) for row in rows)
    return make_df(spark, weather_rows, HOURLY_WEATHER_SCHEMA)


def make_synthetic_rows(station_id, count):
    return [
        make_stored_row(station_id, hour(i), synthetic_pm2_5(station_id, i))
        for i in range(count)
    ]


def column(df, name):
    return [row[name] for row in collect_sorted(df, "station_id", "epoch_s")]


@pytest.fixture(scope="module", params=[1, 50], ids=["hourly", "with gaps"])
def ramp(request, spark):
    """Return 200 rows whose AQI equals the row index, regardless of timestamp spacing."""
    return make_features_df(
        spark, (make_stored_row(1, hour(i * request.param), aqi=i) for i in range(200))
    )


def test_lags_and_rolling_windows_are_row_based(ramp):
    for i, row in enumerate(collect_sorted(features.with_aqi_trends(ramp), "epoch_s")):
        assert [row[name] for name in LAGS.values()] == [
            i - k if i >= k else None for k in LAGS
        ]
        rolling = row["aqi_rolling_mean_24h"], row["aqi_rolling_std_24h"]
        assert rolling == pytest.approx(
            (i - 11.5, math.sqrt(50)) if i >= 23 else (None, None)
        )


def test_targets_average_complete_future_day_windows(ramp):
    for i, row in enumerate(
        collect_sorted(features.with_targets(ramp, warm_up_rows=23), "epoch_s")
    ):
        for day, name in TARGETS.items():
            assert row[name] == (
                i + 24 * day - 11.5 if 23 <= i < 200 - 24 * day else None
            )


def test_cleaning_drops_trial_rows_and_invalid_pm2_5(spark):
    values = [10.0, 10.0, 0.0, -1.0, float("nan"), None, 100.0]
    rows = [
        make_stored_row(1, 1_700_000_010 + i, value) for i, value in enumerate(values)
    ]
    clean_rows = collect_sorted(
        cleaning.clean_history(make_features_df(spark, rows)), "epoch_s"
    )
    actual = [
        (r["epoch_s"], r["row_index"], r["aqi"], r["aqi_change_rate"])
        for r in clean_rows
    ]
    assert actual == [(1_700_000_011, 0, 41, 0), (1_700_000_016, 1, 174, 133)]


def test_change_rate_is_computed_before_dropping_rows_without_weather(spark):
    first = make_stored_row(1, hour(0), 10.0)
    last = make_stored_row(1, hour(1), 12.0)
    readings_df = make_features_df(
        spark, [first, make_stored_row(1, hour(0) + 1_020, 100.0), last]
    )
    joined_df = cleaning.history_with_weather(
        readings_df, make_weather_df(spark, [first, last])
    )
    assert column(joined_df, "aqi_change_rate") == [0, 50 - 174]


def test_fill_missing_backfills_before_forward_filling(spark):
    values = [None, float("nan"), 5.0, None, -7.0, None]
    rows = [
        make_stored_row(1, hour(1_000 * i), value, co=None)
        for i, value in enumerate(values)
    ]
    filled_df = cleaning.fill_missing(
        make_features_df(spark, [*rows, make_stored_row(2, hour(0), None)])
    )
    assert column(filled_df, "pm2_5") == [5.0, 5.0, 5.0, -7.0, -7.0, -7.0, None]
    assert column(filled_df, "filled_values") == [1, 1, 0, 1, 0, 1, 0]


def test_training_set_drops_144_rows_per_station_and_splits_85_15(spark):
    rows = (
        make_synthetic_rows(1, 144)
        + make_synthetic_rows(2, 145)
        + make_synthetic_rows(3, 200)
    )
    split_df = chronological_split(
        features.build_training_set(
            make_features_df(spark, rows), make_weather_df(spark, rows)
        )
    )
    actual = [
        (r["station_id"], r["split"])
        for r in collect_sorted(split_df, "station_id", "epoch_s")
    ]
    assert actual == [(2, "test")] + [(3, "train")] * 47 + [(3, "test")] * 9


def test_split_gap_removes_only_training_rows(ramp):
    split_labels = column(chronological_split(ramp, gap_rows=72), "split")
    assert split_labels == ["train"] * 98 + ["gap"] * 72 + ["test"] * 30


def test_model_inputs_have_no_future_or_cross_station_leakage(spark):
    def build_inputs(rows):
        return features.build_model_inputs(
            make_features_df(spark, rows), make_weather_df(spark, rows)
        )

    full_df = build_inputs(
        make_synthetic_rows(2, 150)[::-1] + make_synthetic_rows(1, 900)
    )
    subset_df = full_df.filter(
        (F.col("station_id") == 1) & (F.col("epoch_s") < hour(100))
    )
    assert_same_rows(subset_df, build_inputs(make_synthetic_rows(1, 100)))


def make_recent_feeds(spark, rows):
    payloads = [
        make_payload(
            index,
            make_pollution_body(make_reading(row["epoch_s"], row["pm2_5"])),
            row["station_id"],
        )
        for index, row in enumerate(rows)
    ]
    return history_readings(make_df(spark, payloads, PAYLOAD_SCHEMA)), make_weather_df(
        spark, rows
    )


def test_episode_ends_only_on_reading_below_threshold(spark):
    series = {0: 100.0, 1: None, 2_000: 300.0, 2_001: 55.45, 5_000: 56.0}
    rows = [make_stored_row(1, hour(index), pm2_5) for index, pm2_5 in series.items()]
    episodes_df = unhealthy_episodes(
        cleaning.filter_usable_readings(make_features_df(spark, rows))
    )
    actual = [
        (r["reading_count"], r["longest_gap_s"])
        for r in collect_sorted(episodes_df, "start_time")
    ]
    assert actual == [(2, 2_000 * 3_600), (1, 0)]
