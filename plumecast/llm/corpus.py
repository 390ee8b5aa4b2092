"""Shared corpus helpers for reading tables, building row keys and materializing results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumecast.storage import Location, create_working_folder

# Rows with the same ID and text are the same document. Null IDs sort last.
DOC_KEY_COLUMNS = ["doc_key", "variant"]
NULL_ID_KEY = 2**63 - 1

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory.

    A single file may have one row group and run as one task, so repartition it to use all cores.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if Location(spark, path).is_file():
        return df.repartition(get_shuffle_partitions(spark), df.columns[0])
    return df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Use it for stages that Spark must not coalesce because data size does not reflect their cost.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def doc_key_columns() -> list[Column]:
    """Build the `DOC_KEY_COLUMNS` expressions from `doc_id` and `text`."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_KEY)).alias("doc_key"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ]


def key_to_doc_id(key_col: str = "doc_key") -> Column:
    """Convert a document key back to its `doc_id`, mapping `NULL_ID_KEY` to null."""
    return F.nullif(F.col(key_col), F.lit(NULL_ID_KEY))


def pack_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the `pack_row` struct and append `extra_cols`, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    input_cols = [F.col("row")[name].alias(name) for name in names]
    return df.select(
        *input_cols, *(column.alias(name) for name, column in extra_cols.items())
    )


def deduplicate_by_key(df: DataFrame, keys: list[str], order_by: Column) -> DataFrame:
    """Keep the first row per key by `order_by`. Spark prunes each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def row_hash() -> Column:
    """Hash the `pack_row` struct to get a tiebreaker that works for columns of any type."""
    return F.xxhash64(F.col("row").cast("string"))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table in shared storage and read it back.

    This truncates the lineage, so losing an executor only reruns its active tasks. Upstream shuffle
    files are released immediately, and the table is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{create_working_folder(spark)}/rows"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
