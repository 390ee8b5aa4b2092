"""Test that each predefined query with reference SQL matches the DuckDB result for that SQL."""

import pytest

from plumecast.plans import accuracy, analysis, feeds, serving, store, training
from tests.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    feeds.read_pollution_current: feeds.CURRENT_READINGS_SQL,
    feeds.read_pollution_history: feeds.HISTORY_READINGS_SQL,
    feeds.read_weather_hourly: feeds.HOURLY_WEATHER_SQL,
    feeds.payload_quarantine: feeds.QUARANTINED_PAYLOADS_SQL,
    feeds.aqi_gapped: feeds.GAPPED_AQI_SQL,
    feeds.backfill_ranges: feeds.BACKFILL_RANGES_SQL,
    feeds.backfill_pending_ranges: feeds.PENDING_RANGES_SQL,
    feeds.weather_request_dates: feeds.WEATHER_REQUEST_DATES_SQL,
    feeds.weather_for_span: feeds.WEATHER_FOR_SPAN_SQL,
    feeds.serving_request_plan: feeds.SERVING_REQUESTS_SQL,
    store.hourly_features: store.HOURLY_FEATURES_SQL,
    store.hourly_ingest: store.INGESTED_TABLE_SQL,
    store.backfill_features: store.BACKFILL_FEATURES_SQL,
    store.history_backfill: store.BACKFILLED_TABLE_SQL,
    store.materialize_staged: store.MERGED_TABLE_SQL,
    store.create_feature_table: store.TABLE_DESCRIPTIONS_SQL,
    store.upsert_batch_report: store.BATCH_EFFECTS_SQL,
    store.feature_table_as_of: store.TIME_TRAVEL_SQL,
    store.latest_stored_aqi: store.LATEST_STORED_AQI_SQL,
    store.stored_feature_audit: store.FEATURE_AUDIT_SQL,
    store.reading_gaps: store.READING_GAPS_SQL,
    store.gap_backfill_ranges: store.GAP_RANGES_SQL,
    training.aqi_contiguous: training.CONTIGUOUS_AQI_SQL,
    training.local_calendar_features: training.LOCAL_CALENDAR_SQL,
    training.clean_history: training.CLEAN_HISTORY_SQL,
    training.join_weather: training.HISTORY_WITH_WEATHER_SQL,
    training.aqi_lags_rolling: training.AQI_TRENDS_SQL,
    training.weather_trends: training.WEATHER_TRENDS_SQL,
    training.forward_targets: training.FORWARD_TARGETS_SQL,
    training.fill_missing_readings: training.FILLED_READINGS_SQL,
    training.training_set: training.TRAINING_SET_SQL,
    training.training_set_refresh: training.TRAINING_SET_CHANGES_SQL,
    training.feature_vector: training.FEATURE_VECTORS_SQL,
    training.chronological_split: training.CHRONOLOGICAL_SPLIT_SQL,
    training.stage_row_counts: training.STAGE_ROW_COUNTS_SQL,
    serving.serving_features: serving.SERVING_FEATURES_SQL,
    serving.latest_feature_row: serving.LATEST_FEATURE_ROWS_SQL,
    serving.current_conditions: serving.CURRENT_CONDITIONS_SQL,
    serving.aqi_category: serving.AQI_CATEGORIES_SQL,
    serving.forecast_cards: serving.FORECAST_CARDS_SQL,
    serving.health_alerts: serving.HEALTH_ALERTS_SQL,
    serving.latest_models: serving.LATEST_MODELS_SQL,
    accuracy.forecast_accuracy: accuracy.FORECAST_ACCURACY_SQL,
    accuracy.forecast_skill: accuracy.FORECAST_SKILL_SQL,
    accuracy.model_version_accuracy: accuracy.VERSION_ACCURACY_SQL,
    accuracy.alert_verification: accuracy.ALERT_VERIFICATION_SQL,
    accuracy.persistence_baseline: accuracy.PERSISTENCE_SCORES_SQL,
    accuracy.training_serving_skew: accuracy.TRAINING_SERVING_SKEW_SQL,
    accuracy.input_drift: accuracy.INPUT_DRIFT_SQL,
    analysis.station_snapshot: analysis.STATION_SNAPSHOT_SQL,
    analysis.aqi_summary: analysis.AQI_SUMMARY_SQL,
    analysis.daily_aqi: analysis.DAILY_AQI_SQL,
    analysis.worst_stations_by_day: analysis.WORST_STATIONS_SQL,
    analysis.weekly_hour_profile: analysis.WEEKLY_HOUR_PROFILE_SQL,
    analysis.unhealthy_episodes: analysis.UNHEALTHY_EPISODES_SQL,
    analysis.feature_target_correlation: analysis.INPUT_TARGET_CORRELATION_SQL,
    analysis.aqi_autocorrelation: analysis.AQI_AUTOCORRELATION_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.mark.parametrize("export", ["medium_data", "awkward_data"])
@parametrize_queries
def test_query_matches_reference_sql(spark, request, export, query):
    data_dir = request.getfixturevalue(export)
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


@parametrize_queries
def test_query_matches_reference_sql_on_empty_tables(spark, empty_data, query):
    assert_same_rows(query(spark, empty_data), run_sql(SQL_BY_QUERY[query], empty_data))


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    "query",
    [
        training.aqi_lags_rolling,
        training.forward_targets,
        training.training_set,
        accuracy.forecast_accuracy,
        analysis.aqi_autocorrelation,
    ],
)
def test_query_matches_reference_sql_when_skewed_stations_are_split(
    spark, awkward_data, query
):
    assert_same_rows(
        query(spark, awkward_data), run_sql(SQL_BY_QUERY[query], awkward_data)
    )
