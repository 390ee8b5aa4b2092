"""Bootstrap a new deployment from raw payloads: backfill, ingest, train and forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.jobs.backfill import run_backfill
from plumecast.jobs.forecast import ServingInputs, predict_stations
from plumecast.jobs.hourly import run_hourly_ingest
from plumecast.jobs.training import run_daily_training
from plumecast.models.forest import DEFAULT_FOREST, ForestSettings
from plumecast.models.registry import ModelRegistry
from plumecast.operators.forecasts import daily_forecast_columns
from plumecast.sources.feature_store import FeatureTable
from plumecast.sources.landing import Feeds
from plumecast.storage import create_working_folder


def run_cold_start(
    feeds: Feeds,
    features: FeatureTable,
    registry: ModelRegistry,
    now_s: int,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Run the four jobs in order and return each stored station's row counts and first forecast."""
    run_backfill(feeds.history, features)
    run_hourly_ingest(feeds.current, features)
    counts = run_daily_training(
        features, feeds.weather, registry, settings
    ).stage_counts
    inputs = ServingInputs(features.spark, feeds, create_working_folder(features.spark))
    forecasts = predict_stations(inputs, registry, now_s).select(
        "station_id",
        F.col("event_time").alias("origin_time"),
        *daily_forecast_columns()
    )
    return counts.select(
        "station_id",
        F.col("stored_rows").alias("table_rows"),
        "train_rows",
        "test_rows",
    ).join(forecasts, "station_id", "left")
