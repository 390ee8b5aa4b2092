"""Queries for forecast accuracy, baseline metrics, training/serving skew and input drift."""

from pyspark.sql import DataFrame, SparkSession

from plumecast.operators import audit, drift, evaluation, features
from plumecast.operators.serving import LOOKBACK_S, serving_features
from plumecast.operators.split import (
    chronological_split,
    holdout_rows,
    train_rows,
    with_split_column,
)
from plumecast.plans.common import (
    NOW_S,
    SQL_WINDOWS,
    format_each,
    comma_join,
    sql_instant,
    sql_alert_level,
    sql_nan_as_null,
    sql_rounded,
)
from plumecast.plans.serving import SERVING_FEATURES_SQL
from plumecast.plans.training import (
    HISTORY_WITH_WEATHER_SQL,
    LABELLED_INPUTS_SQL,
    SPLIT_TRAINING_SET_SQL,
    SQL_TARGETS,
    training_set,
)
from plumecast.schema import MODEL_INPUTS, PREDICTIONS, READING_KEY, TARGETS
from plumecast.sources.dataset import Dataset
from plumecast.storage import materialize

_SQL_ERROR_METRICS = "sqrt(avg((actual - prediction) ** 2)) AS rmse, avg(abs(actual - prediction)) AS mae"
_SQL_R2 = """
CASE WHEN count(*) < 2 THEN NULL
     WHEN min(actual) = max(actual) THEN bool_and(actual = prediction)::DOUBLE
     ELSE 1 - avg((actual - prediction) ** 2) / var_pop(actual) END AS r2
"""
_SQL_HORIZONS = f"unnest(range(1, 4)) AS horizon, unnest([{comma_join(TARGETS.values())}]) AS actual"

_VERIFIED_RUNS_SQL = f"""
SELECT *
FROM (SELECT DISTINCT * FROM forecast_runs)
JOIN (
    SELECT station_id, epoch_s AS origin_s, {SQL_TARGETS},
           CASE WHEN count(*) OVER last_day = 24 THEN avg(aqi) OVER last_day END AS baseline
    FROM ({HISTORY_WITH_WEATHER_SQL}) {SQL_WINDOWS}
) USING (station_id, origin_s)
"""
_VERIFIED_PAIRS_SQL = f"""
SELECT *
FROM (
    SELECT {_SQL_HORIZONS}, unnest([{comma_join(PREDICTIONS.values())}]) AS prediction,
           unnest([version_day1, version_day2, version_day3]) AS model_version, origin_s, baseline
    FROM ({_VERIFIED_RUNS_SQL})
)
WHERE actual IS NOT NULL AND NOT isnan(prediction)
"""


def _verified_runs(dataset: Dataset) -> DataFrame:
    runs_df = dataset.forecast_runs()
    return evaluation.with_outcomes(
        runs_df, dataset.stored_features(), dataset.hourly_weather()
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared of issued forecasts against actuals, per horizon."""
    return evaluation.forecast_accuracy(_verified_runs(Dataset(spark, data_dir)))


FORECAST_ACCURACY_SQL = f"""
SELECT horizon, count(*) AS pair_count, {_SQL_ERROR_METRICS}, {_SQL_R2}
FROM ({_VERIFIED_PAIRS_SQL})
GROUP BY horizon
"""


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare issued forecasts with the persistence baseline, by month and horizon."""
    return evaluation.forecast_skill(_verified_runs(Dataset(spark, data_dir)))


FORECAST_SKILL_SQL = f"""
SELECT date_trunc('month', {sql_instant("origin_s")})::DATE AS month_start, horizon,
       count(*) AS pair_count, avg(prediction - actual) AS bias,
       sqrt(avg((actual - prediction) ** 2)) AS rmse,
       sqrt(avg((actual - baseline) ** 2)) AS baseline_rmse,
       1 - sum((actual - prediction) ** 2) / nullif(sum((actual - baseline) ** 2), 0) AS skill
FROM ({_VERIFIED_PAIRS_SQL})
WHERE baseline IS NOT NULL
GROUP BY month_start, horizon
"""


def model_version_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's production error with its registered holdout error."""
    dataset = Dataset(spark, data_dir)
    return evaluation.version_accuracy(
        _verified_runs(dataset), dataset.model_registry()
    )


VERSION_ACCURACY_SQL = f"""
WITH in_use AS (
    SELECT horizon, model_version, count(*) AS pair_count, {_SQL_ERROR_METRICS}
    FROM ({_VERIFIED_PAIRS_SQL})
    WHERE model_version IS NOT NULL
    GROUP BY horizon, model_version
)
SELECT in_use.*, {sql_nan_as_null("entry.rmse")} AS registered_rmse,
       in_use.rmse / nullif(registered_rmse, 0) AS rmse_ratio
FROM in_use
LEFT JOIN model_registry entry
  ON entry.model_name = 'aqi_day' || horizon AND entry.model_version = in_use.model_version
"""


def alert_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert confusion matrix: run counts by issued and actual alert level."""
    return evaluation.alert_verification(_verified_runs(Dataset(spark, data_dir)))


ALERT_VERIFICATION_SQL = f"""
WITH worst AS (
    SELECT greatest({format_each(sql_rounded("{0}"), PREDICTIONS.values())}) AS issued,
           greatest({format_each(sql_rounded("{0}"), TARGETS.values())}) AS actual
    FROM ({_VERIFIED_RUNS_SQL})
    WHERE {format_each("NOT isnan({})", [*PREDICTIONS.values(), *TARGETS.values()], " AND ")}
)
SELECT {sql_alert_level("issued")} AS issued_level, {sql_alert_level("actual")} AS actual_level,
       count(*) AS run_count,
       run_count / sum(run_count) OVER (PARTITION BY issued_level) AS share_of_issued
FROM worst
GROUP BY issued_level, actual_level
"""


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station holdout metrics for the persistence baseline (trailing 24-hour mean)."""
    required_cols = [*READING_KEY, evaluation.PERSISTENCE_COLUMN, *TARGETS.values()]
    split_df = chronological_split(
        materialize(training_set(spark, data_dir).select(*required_cols))
    )
    return evaluation.persistence_scores(holdout_rows(split_df))


PERSISTENCE_SCORES_SQL = f"""
SELECT station_id, horizon, count(*) AS test_rows, {_SQL_ERROR_METRICS}, {_SQL_R2}
FROM (
    SELECT station_id, {_SQL_HORIZONS}, aqi_rolling_mean_24h AS prediction
    FROM ({SPLIT_TRAINING_SET_SQL})
    WHERE split = 'test'
)
GROUP BY station_id, horizon
"""


def training_serving_skew(
    spark: SparkSession, data_dir: str, now_s: int = NOW_S
) -> DataFrame:
    """Measure how much each model input differs between training and serving for the same hour."""
    dataset = Dataset(spark, data_dir)
    weather_df = materialize(dataset.hourly_weather())
    training_df = features.build_model_inputs_since(
        dataset.stored_features(), weather_df, now_s - LOOKBACK_S
    )
    serving_df = serving_features(dataset.history_readings(), weather_df, now_s)
    return audit.training_serving_skew(training_df, serving_df)


TRAINING_SERVING_SKEW_SQL = f"""
WITH distances AS (
    SELECT unnest({MODEL_INPUTS}) AS feature_name,
           unnest([{format_each("abs(trained.{0} - served.{0})::DOUBLE", MODEL_INPUTS)}]) AS distance
    FROM ({LABELLED_INPUTS_SQL}) trained
    JOIN ({SERVING_FEATURES_SQL}) served USING (station_id, epoch_s)
)
SELECT feature_name, count(diff) AS pair_count, count(*) FILTER (diff > 0) AS differing_pairs,
       avg(diff) AS mean_abs_diff, max(diff) AS max_abs_diff
FROM (SELECT unnest({MODEL_INPUTS}) AS feature_name)
LEFT JOIN (SELECT *, CASE WHEN distance <= 1e-6 THEN 0 ELSE distance END AS diff FROM distances)
USING (feature_name)
GROUP BY feature_name
"""


def input_drift(spark: SparkSession, data_dir: str, now_s: int = NOW_S) -> DataFrame:
    """Measure the distribution drift of each live model input relative to the train split."""
    dataset = Dataset(spark, data_dir)
    weather_df = materialize(dataset.hourly_weather())
    examples_df = features.build_training_set(dataset.stored_features(), weather_df)
    train_df = train_rows(
        with_split_column(materialize(examples_df.select(*READING_KEY, *MODEL_INPUTS)))
    )
    return drift.input_drift(
        train_df, serving_features(dataset.history_readings(), weather_df, now_s)
    )


_SQL_INPUT_VALUES = (
    f"unnest({MODEL_INPUTS}) AS feature_name, "
    f"round_even(unnest([{format_each('{}::DOUBLE', MODEL_INPUTS)}]), 6) + 0 AS value"
)
INPUT_DRIFT_SQL = f"""
WITH sides AS (
    SELECT {_SQL_INPUT_VALUES}, true AS is_train
    FROM ({SPLIT_TRAINING_SET_SQL}) WHERE split = 'train'
    UNION ALL SELECT {_SQL_INPUT_VALUES}, false FROM ({SERVING_FEATURES_SQL})
), shares AS (
    SELECT *,
           sum(is_train::INT) OVER up_to / nullif(sum(is_train::INT) OVER whole, 0)
           - sum(1 - is_train::INT) OVER up_to / nullif(sum(1 - is_train::INT) OVER whole, 0)
               AS gap,
           value NOT BETWEEN min(value) FILTER (is_train) OVER whole
                         AND max(value) FILTER (is_train) OVER whole AS is_outside
    FROM sides
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature_name), up_to AS (whole ORDER BY value)
)
SELECT feature_name, count(*) FILTER (is_train) AS train_count,
       count(*) FILTER (NOT is_train) AS live_count, max(abs(gap)) AS ks_distance,
       CASE WHEN ks_distance IS NOT NULL THEN count(*) FILTER (is_outside) END AS outside_count
FROM (SELECT unnest({MODEL_INPUTS}) AS feature_name) LEFT JOIN shares USING (feature_name)
GROUP BY feature_name
"""
