"""Chronological train/test split and row counts for each preceding pipeline stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumecast.operators.cleaning import is_usable
from plumecast.operators.features import is_training_row
from plumecast.operators.lookup import join_on_station
from plumecast.operators.series import row_index, series_length, with_scans
from plumecast.schema import READING_KEY
from plumecast.storage import dropping_shuffles, materialize

TRAIN_FRACTION = 0.85
STAGES = [
    "stored_rows",
    "clean_rows",
    "joined_rows",
    "feature_rows",
    "train_rows",
    "test_rows",
]


def _train_size(row_count: Column, train_fraction: float) -> Column:
    return F.floor(row_count * train_fraction)


def chronological_split(
    training_df: DataFrame, train_fraction: float = TRAIN_FRACTION, gap_rows: int = 0
) -> DataFrame:
    """Add `row_index` and `split`: each station's oldest rows are `train`, the rest `test`.

    The labels of the last train rows use values from the test period. To prevent this leakage,
    set `gap_rows` to 72, which marks that many trailing train rows `gap`. The input is read twice.
    """
    index = F.col("row_index")
    test_start_index = _train_size(F.col("_length"), train_fraction)
    split_col = (
        F.when(index >= test_start_index, "test")
        .when(index >= test_start_index - gap_rows, "gap")
        .otherwise("train")
    )
    return (
        with_scans(training_df, {"row_index": row_index(), "_length": series_length()})
        .withColumn("split", split_col)
        .drop("_length")
    )


def with_split_column(training_df: DataFrame, gap_rows: int = 0) -> DataFrame:
    """Add the `split` column of `chronological_split`, using a plan that is cheap to re-evaluate.

    Row numbers are computed on the key columns only, and just the start times of each station's
    gap and test periods are materialized.
    """
    epoch_s = F.col("epoch_s")
    split_col = F.col("split")
    boundary_aggs = F.min(epoch_s).alias("_gap_s"), F.min(
        F.when(split_col == "test", epoch_s)
    ).alias("_test_s")
    with dropping_shuffles(training_df.sparkSession):
        boundaries_df = materialize(
            chronological_split(training_df.select(*READING_KEY), gap_rows=gap_rows)
            .filter(split_col != "train")
            .groupBy("station_id")
            .agg(*boundary_aggs)
        )
        joined_df = join_on_station(training_df, boundaries_df, "inner")
    split_col = F.when(epoch_s >= F.col("_test_s"), "test").when(
        epoch_s >= F.col("_gap_s"), "gap"
    )
    return joined_df.select(
        *training_df.columns, split_col.otherwise("train").alias("split")
    )


def train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == "train")


def holdout_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == "test")


def stage_row_counts(
    features_df: DataFrame, labelled_df: DataFrame, gap_rows: int = 0
) -> DataFrame:
    """Count the rows per station after each stage, from stored features to the train/test split.

    `labelled_df` is the result of `build_labelled_inputs` for the same features.
    """
    stored_counts_df = features_df.groupBy("station_id").agg(
        F.count("*").alias("stored_rows"), F.count_if(is_usable()).alias("clean_rows")
    )
    labelled_counts_df = labelled_df.groupBy("station_id").agg(
        F.count("*").alias("joined_rows"),
        F.count_if(is_training_row()).alias("feature_rows"),
    )
    train_size = _train_size(F.col("feature_rows"), TRAIN_FRACTION)
    return (
        stored_counts_df.join(labelled_counts_df, "station_id", "left")
        .fillna(0, ["joined_rows", "feature_rows"])
        .withColumn("train_rows", F.greatest(train_size - gap_rows, F.lit(0)))
        .withColumn("test_rows", F.col("feature_rows") - train_size)
    )
