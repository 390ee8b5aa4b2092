"""Join a large, skewed table to a lookup table with one row per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.functions.clock import period_index
from plumecast.operators.series import BLOCK_S
from plumecast.storage import materialize

BROADCAST_LIMIT_BYTES = 32 * 2**20
_FIELD_BYTES = 16


def _estimate_size_bytes(df: DataFrame) -> int:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_columns)) + _FIELD_BYTES * len(
        df.columns
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def join_on_station(
    readings: DataFrame,
    lookup: DataFrame,
    how: str = "left",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left, inner or semi join on `station_id` without shuffling a whole station to one task.

    `lookup` grows with the data, so it is broadcast only if its estimated size is within
    `broadcast_limit`. Otherwise the join key is salted with the reading's time block, and each
    lookup row is replicated only for the blocks in which its station has readings.
    """
    if _estimate_size_bytes(lookup) <= broadcast_limit:
        return readings.join(F.broadcast(lookup), "station_id", how)
    salted_key = ["station_id", "_salt"]
    salted_readings = readings.withColumn(
        "_salt", period_index(F.col("epoch_s"), BLOCK_S)
    )
    salted_lookup = (
        salted_readings.select(*salted_key)
        .distinct()
        .join(lookup.hint("merge"), "station_id")
    )
    return salted_readings.join(
        salted_lookup.hint("shuffle_hash"), salted_key, how
    ).drop("_salt")


def filter_to_reading_range(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Filter `df` to timestamps between each station's first and last reading, inclusive."""
    epoch_s = F.col("epoch_s")
    bounds = F.min(epoch_s).alias("_first_s"), F.max(epoch_s).alias("_last_s")
    joined = join_on_station(
        df, materialize(readings.groupBy("station_id").agg(*bounds)), "inner"
    )
    return joined.filter(epoch_s.between(F.col("_first_s"), F.col("_last_s"))).select(
        *df.columns
    )
