"""Evaluate forecasts on a holdout set and against observed outcomes in production."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumecast.functions.alerts import alert_level, worst_aqi
from plumecast.functions.clock import month_start
from plumecast.functions.metrics import regression_metrics, mae, r2, rmse
from plumecast.functions.numeric import all_not_null, nan_as_null
from plumecast.operators.blocking import make_block_assigner
from plumecast.operators.cleaning import join_weather, filter_usable_readings
from plumecast.operators.features import with_targets
from plumecast.operators.forecasts import model_name, explode_horizons, round_columns
from plumecast.operators.versions import get_latest_records
from plumecast.schema import PREDICTIONS, TARGETS, VERSIONS, WEATHER_COLUMNS

# Persistence baseline: use the trailing daily mean as the forecast.
PERSISTENCE_COLUMN = "aqi_rolling_mean_24h"


def prediction_pairs(
    predictions: DataFrame, **extra_columns: dict[int, str]
) -> DataFrame:
    """Explode labelled rows by `horizon`, dropping those missing `actual` or `prediction`."""
    pairs = predictions.select(
        "*", explode_horizons(actual=TARGETS, prediction=PREDICTIONS, **extra_columns)
    )
    return pairs.dropna(subset=["actual", "prediction"])


def score(pairs: DataFrame, group_columns: list[str], count_alias: str) -> DataFrame:
    """Compute the pair count, RMSE, MAE and R-squared for each group."""
    return pairs.groupBy(*group_columns).agg(
        F.count("*").alias(count_alias), *regression_metrics()
    )


def persistence_scores(holdout: DataFrame) -> DataFrame:
    """Score the persistence forecast per station and horizon as a baseline for the models."""
    predictions = holdout.withColumns(
        {name: F.col(PERSISTENCE_COLUMN) for name in PREDICTIONS.values()}
    )
    return score(prediction_pairs(predictions), ["station_id", "horizon"], "test_rows")


def station_scores(pairs: DataFrame) -> DataFrame:
    """Score `prediction_pairs` output and the persistence baseline per station and horizon.

    Unlike pooled scores, these do not count differences between stations as explained variance.
    """
    baseline_pair = F.col("actual"), F.col(PERSISTENCE_COLUMN)
    baseline_metrics = (
        metric(*baseline_pair).alias(f"baseline_{metric.__name__}")
        for metric in (rmse, mae, r2)
    )
    grouped = pairs.groupBy("station_id", "horizon")
    return grouped.agg(
        F.count("*").alias("test_rows"), *regression_metrics(), *baseline_metrics
    )


def with_outcomes(
    runs: DataFrame, features: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join each forecast run to the targets of its origin reading, computed as in training.

    Runs whose origin is not a usable reading with complete weather data are dropped.
    """
    readings = filter_usable_readings(features)
    history = join_weather(readings, weather).filter(all_not_null(WEATHER_COLUMNS))
    outcomes = with_targets(history.transform(make_block_assigner(readings))).select(
        "station_id",
        F.col("epoch_s").alias("origin_s"),
        PERSISTENCE_COLUMN,
        *TARGETS.values(),
    )
    # A plain shuffle on both sides lets Spark split skewed partitions when many runs share an origin.
    return runs.join(outcomes.hint("merge"), ["station_id", "origin_s"])


def forecast_accuracy(verified_runs: DataFrame) -> DataFrame:
    """Score the output of `with_outcomes` per horizon."""
    return score(prediction_pairs(verified_runs), ["horizon"], "pair_count")


def forecast_skill(verified_runs: DataFrame) -> DataFrame:
    """Compare issued forecasts with persistence on the same runs, per origin month and horizon.

    `skill` is the fractional reduction in squared error from the baseline; it is negative when
    the models perform worse than the baseline. `bias` is positive when they overpredict.
    """
    actual = F.col("actual")
    prediction = F.col("prediction")
    return (
        prediction_pairs(verified_runs.dropna(subset=PERSISTENCE_COLUMN))
        .groupBy(month_start(F.col("origin_s")).alias("month_start"), "horizon")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(prediction - actual).alias("bias"),
            rmse(actual, prediction).alias("rmse"),
            rmse(actual, F.col(PERSISTENCE_COLUMN)).alias("baseline_rmse"),
        )
        .withColumn("skill", 1 - F.try_divide("rmse", "baseline_rmse") ** 2)
    )


def version_accuracy(verified_runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each model version's production error and its ratio to the registered RMSE."""
    pairs = prediction_pairs(verified_runs, model_version=VERSIONS)
    live_scores = score(
        pairs.dropna(subset="model_version"), ["horizon", "model_version"], "pair_count"
    )
    model_key = ["model_name", "model_version"]
    registered_scores = (
        get_latest_records(registry, model_key, ["entry_id"])
        .withColumns(nan_as_null(["rmse"]))
        .select(*model_key, F.col("rmse").alias("registered_rmse"))
    )
    return (
        live_scores.withColumn("model_name", model_name())
        .join(registered_scores, model_key, "left")
        .select(
            "horizon", "model_version", "pair_count", "rmse", "mae", "registered_rmse"
        )
        .withColumn("rmse_ratio", F.try_divide("rmse", "registered_rmse"))
    )


def alert_verification(verified_runs: DataFrame) -> DataFrame:
    """Build a confusion matrix of run counts by issued and actual alert level."""
    issued_level = alert_level(worst_aqi(round_columns(PREDICTIONS.values()))).alias(
        "issued_level"
    )
    actual_level = alert_level(worst_aqi(round_columns(TARGETS.values()))).alias(
        "actual_level"
    )
    issued_total = F.sum("run_count").over(Window.partitionBy("issued_level"))
    return (
        verified_runs.groupBy(issued_level, actual_level)
        .agg(F.count("*").alias("run_count"))
        .dropna()
        .withColumn("share_of_issued", F.col("run_count") / issued_total)
    )
