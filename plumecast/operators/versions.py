"""Deduplication and upsert helpers for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the latest `count` rows per key, ranked by `order_cols` descending.

    Spark applies the limit within each input partition before the shuffle, so a skewed key
    shuffles at most `count` rows per partition.
    """
    rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_cols))
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= count).drop("_rank")


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return `target_df` with `updates_df` upserted: matching keys replaced, new keys inserted."""
    return target_df.join(
        updates_df.select(*key_cols), list(key_cols), "left_anti"
    ).unionByName(updates_df)


def drop_outdated(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    keep_equal: bool,
) -> DataFrame:
    """Drop rows that have a newer version in `existing_df` or, unless `keep_equal`, an equal one."""
    versions_df = existing_df.select(*key_cols, F.struct(*order_cols).alias("_known"))
    version = F.struct(*order_cols)
    existing_version = F.col("_known")
    is_current = existing_version.isNull() | (
        version >= existing_version if keep_equal else version > existing_version
    )
    return (
        incoming_df.join(versions_df, list(key_cols), "left")
        .filter(is_current)
        .select(*incoming_df.columns)
    )
