"""Test the properties of executed physical plans that determine query scalability."""

import re

import pytest

from plumecast.operators.features import build_training_set
from plumecast.plans import accuracy, analysis, feeds, serving, store, training
from plumecast.sources import weather
from plumecast.sources.bodies import with_body
from plumecast.sources.dataset import Dataset


@pytest.fixture
def executed(spark, small_data, capsys):
    def get_executed_plan(query):
        result_df = query(spark, small_data)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield get_executed_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("query", "feed_count"),
    [
        (feeds.read_pollution_current, 1),
        (feeds.weather_for_span, 1),
        (store.backfill_features, 1),
        (training.weather_trends, 1),
        (training.training_set, 1),
        (training.stage_row_counts, 1),
        (serving.latest_feature_row, 2),
        (accuracy.forecast_accuracy, 1),
        (analysis.feature_target_correlation, 1),
    ],
)
def test_each_feed_is_parsed_once_in_jvm(executed, query, feed_count):
    plan = executed(query)
    assert plan.count("from_json(") == feed_count
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "query", [accuracy.training_serving_skew, accuracy.input_drift]
)
def test_training_serving_comparison_parses_weather_once(executed, monkeypatch, query):
    parse_calls = []
    monkeypatch.setattr(
        weather, "with_body", lambda *args: parse_calls.append(1) or with_body(*args)
    )
    assert "temperature_2m" not in executed(query)
    assert len(parse_calls) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(executed):
    scan = executed(analysis.daily_aqi).partition("PushedFilters")[2]
    assert (
        "GreaterThan(epoch_s,1700000010)" in scan and "GreaterThan(pm2_5,0.0)" in scan
    )
    assert "struct<station_id:bigint,epoch_s:bigint,pm2_5:double>" in scan


@pytest.mark.parametrize(
    "query",
    [
        feeds.read_weather_hourly,
        serving.current_conditions,
        analysis.station_snapshot,
        analysis.worst_stations_by_day,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(executed, query):
    assert re.search(r"WindowGroupLimit .* Partial", executed(query))


def test_weather_is_never_broadcast(executed):
    assert "Broadcast" not in executed(training.training_set) + executed(
        serving.serving_features
    )


def test_unskewed_stations_skip_block_boundary_pass(executed):
    assert "Union" not in executed(training.training_set)


@pytest.mark.usefixtures("small_blocks")
def test_window_frames_scan_input_once(executed):
    plan = executed(training.aqi_lags_rolling)
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 1)


def test_training_from_merged_table_joins_weather_once(executed):
    def build_from_merged_table(spark, data_dir):
        weather_df = Dataset(spark, data_dir).hourly_weather()
        return build_training_set(store.materialize_staged(spark, data_dir), weather_df)

    assert executed(build_from_merged_table).count("SortMergeJoin") == 1
