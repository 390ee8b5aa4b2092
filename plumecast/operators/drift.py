"""Measure feature drift between training and live model inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.functions.inputs import input_array, input_name
from plumecast.operators.series import (
    SeriesSpec,
    assign_balanced_blocks,
    running_total,
    total,
    with_scans,
)
from plumecast.schema import MODEL_INPUTS

DECIMALS = 6

_VALUE_SERIES = SeriesSpec(["position"], ["value"])
_DATASETS = ("train", "live")


def input_drift(train: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance and out-of-range count for each input.

    `outside_count` is the number of live values outside the training range. Values are rounded to
    six decimals and nulls are excluded. Both metrics are null if either dataset has no values.
    Equal values are counted map-side and both cumulative distributions are computed in blocks, so
    no single task sorts all values of an input.
    """
    combined = train.select(
        input_array().alias("inputs"), F.lit(True).alias("is_train")
    ).union(live.select(input_array(), F.lit(False)))
    value_counts = (
        combined.select("is_train", F.posexplode("inputs").alias("position", "value"))
        .filter(F.isnotnull("value"))
        .groupBy("position", F.bround("value", DECIMALS).alias("value"))
        .agg(
            F.count_if("is_train").alias("train"),
            F.count_if(~F.col("is_train")).alias("live"),
        )
    )
    scans = {f"{dataset}_up_to": running_total(F.col(dataset)) for dataset in _DATASETS}
    scans |= {f"{dataset}_total": total(F.col(dataset)) for dataset in _DATASETS}
    cdf_diff = F.try_divide("train_up_to", "train_total") - F.try_divide(
        "live_up_to", "live_total"
    )
    is_out_of_range = F.expr("train_up_to = 0 OR train_up_to - train = train_total")
    out_of_range_count = F.when(
        cdf_diff.isNotNull(), F.col("live") * is_out_of_range.cast("long")
    )

    # Add a placeholder row per input so that inputs with no values still appear in the result.
    all_inputs = train.sparkSession.range(len(MODEL_INPUTS), numPartitions=1).toDF(
        "position"
    )
    return (
        with_scans(
            assign_balanced_blocks(value_counts, _VALUE_SERIES), scans, _VALUE_SERIES
        )
        .unionByName(all_inputs, allowMissingColumns=True)
        .groupBy(input_name(F.col("position")).alias("feature_name"))
        .agg(
            *(
                F.coalesce(F.sum(dataset), F.lit(0)).alias(f"{dataset}_count")
                for dataset in _DATASETS
            ),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
            F.sum(out_of_range_count).alias("outside_count"),
        )
    )
