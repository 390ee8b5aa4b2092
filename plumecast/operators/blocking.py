"""Partitioning of wide DataFrames into time blocks sized by each station's row volume."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.functions.clock import DAY_S, period_index
from plumecast.operators.lookup import join_on_station
from plumecast.operators.series import BLOCK_COLUMN, WHOLE_SERIES_BLOCK
from plumecast.storage import materialize

BLOCK_ROWS = 50_000


def make_block_assigner(reading_keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns blocks to readings whose keys are a subset of `reading_keys`.

    A station with up to `BLOCK_ROWS` rows (over five years of hourly data) is a single block with
    no boundaries. Larger stations get blocks of as many days as are guaranteed to fit that limit,
    with a minimum of one day. Sizing scans only the key columns and does not affect results.
    """
    epoch_s = F.col("epoch_s")
    block_s = F.greatest(F.floor(BLOCK_ROWS / F.max("count")), F.lit(1)) * DAY_S
    block_sizes = (
        reading_keys.groupBy("station_id", period_index(epoch_s, DAY_S))
        .count()
        .groupBy("station_id")
        .agg(F.when(F.sum("count") > BLOCK_ROWS, block_s).alias("_block_s"))
        .dropna()
    )
    if block_sizes.isEmpty():
        return lambda df: df.withColumn(BLOCK_COLUMN, F.lit(WHOLE_SERIES_BLOCK))
    block_sizes = materialize(block_sizes)
    block = F.coalesce(F.floor(epoch_s / F.col("_block_s")), F.lit(WHOLE_SERIES_BLOCK))
    return (
        lambda df: join_on_station(df, block_sizes)
        .withColumn(BLOCK_COLUMN, block)
        .drop("_block_s")
    )
