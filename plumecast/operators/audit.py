"""Data quality checks for model inputs."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.functions.aqi import MAX_AQI, aqi_of
from plumecast.functions.clock import HOUR_S, calendar_fields, instant, period_index
from plumecast.functions.inputs import input_array, input_name
from plumecast.functions.numeric import all_not_null, nan_as_null
from plumecast.operators.cleaning import TRIAL_CUTOFF_S, has_usable_pm2_5
from plumecast.operators.series import with_lag_columns
from plumecast.schema import MODEL_INPUTS, POLLUTANTS, READING_KEY

SKEW_TOLERANCE = 1e-6


def audit_features(features: DataFrame, cutoff_s: int = TRIAL_CUTOFF_S) -> DataFrame:
    """Count the stored rows that training will drop or misinterpret, by station and cause."""
    epoch_s = F.col("epoch_s")
    matches_utc = (
        F.col(name).eqNullSafe(utc) for name, utc in calendar_fields(epoch_s).items()
    )
    violations = {
        "early_rows": epoch_s <= cutoff_s,
        "off_hour_rows": epoch_s % HOUR_S != 0,
        "bad_pm25_rows": ~has_usable_pm2_5().eqNullSafe(True),
        "incomplete_rows": ~all_not_null(
            name for name in POLLUTANTS if name != "pm2_5"
        ),
        "false_500_rows": (F.col("aqi") == MAX_AQI)
        & (aqi_of(F.col("pm2_5")) < MAX_AQI),
        "non_utc_rows": ~reduce(operator.and_, matches_utc),
    }
    return (
        features.withColumns(nan_as_null(POLLUTANTS))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("stored_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Return one row per run of missing clock hours between a station's consecutive readings."""
    first_missing = period_index(F.col("previous_s"), HOUR_S) + 1
    next_observed = period_index(F.col("epoch_s"), HOUR_S)
    return (
        with_lag_columns(readings.select(*READING_KEY), {"previous_s": "epoch_s"})
        .filter(first_missing < next_observed)
        .select(
            "station_id",
            instant(first_missing * HOUR_S).alias("gap_start"),
            instant(next_observed * HOUR_S).alias("gap_end"),
            (next_observed - first_missing).alias("missing_hours"),
        )
    )


def training_serving_skew(training: DataFrame, serving: DataFrame) -> DataFrame:
    """Measure training-serving skew per feature over the readings present in both DataFrames."""
    joined = training.select(*READING_KEY, input_array().alias("trained")).join(
        serving.select(*READING_KEY, input_array().alias("served")).hint("merge"),
        READING_KEY,
    )
    abs_diffs = F.zip_with(
        "trained", "served", lambda trained, served: F.abs(trained - served)
    )
    diff = F.when(F.col("distance") <= SKEW_TOLERANCE, 0.0).otherwise(F.col("distance"))
    # A null placeholder row per feature keeps features with no matched pairs in the result.
    placeholders = training.sparkSession.range(len(MODEL_INPUTS), numPartitions=1).toDF(
        "position"
    )
    return (
        joined.select(F.posexplode(abs_diffs).alias("position", "distance"))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            input_name(F.col("position")).alias("feature_name"),
            F.count(diff).alias("pair_count"),
            F.count_if(diff > 0).alias("differing_pairs"),
            F.avg(diff).alias("mean_abs_diff"),
            F.max(diff).alias("max_abs_diff"),
        )
        .drop("position")
    )
