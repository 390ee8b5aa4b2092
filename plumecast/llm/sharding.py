"""Uniform random shuffling into exact-size shards using a hypergeometric communication matrix.

Rows move from about sqrt(n) source partitions to about as many *cells*, each a fixed range of slots
in one shard. The matrix holds the row count for each partition and cell, sampled from the same
distribution as a uniform random permutation would produce (Gustedt, 2008). Each partition permutes
its rows and assigns them to cells according to its matrix row, then each cell permutes the rows it
receives. No shard is ever sorted as a whole, and only partition sizes are collected to the driver.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumecast.llm.arrays import segment_ids, run_offsets
from plumecast.llm.corpus import materialize, pack_row, row_hash, unpack_row
from plumecast.session import ship_package

# Skew margin: random variation alone won't push a partition past twice the mean plus this many rows.
_SLACK_ROWS = 64


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return per-category counts for `sample_size` items sampled without replacement.

    NumPy's sampler is limited to a billion items; this one supports any population size. It selects
    each item with equal probability, then adds or removes items the same way until the size is
    exact. Every step treats all items alike, so all subsets of `sample_size` are equally likely.
    """
    sampled = np.zeros_like(category_sizes)
    while shortfall := sample_size - sampled.sum():
        pool = category_sizes - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class CommunicationMatrix:
    """Random matrix of partition-to-cell row counts with fixed row and column sums."""

    partition_sizes: np.ndarray
    cell_sizes: np.ndarray
    seed: int

    def row(self, partition: int) -> np.ndarray:
        """Return how many rows `partition` sends to each cell, without sampling the full matrix.

        Cell capacity is recursively split between two halves of the partitions. Each split has
        its own deterministic seed, so all tasks sample the same matrix.
        """
        low = 0
        high = len(self.partition_sizes)
        capacity = self.cell_sizes
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = sample_multivariate_hypergeometric(
                rng, capacity, self.partition_sizes[low:middle].sum()
            )
            if partition < middle:
                high, capacity = middle, left_counts
            else:
                low, capacity = middle, capacity - left_counts
        return capacity

    def cells(self, partitions: pa.Array, positions: pa.Array) -> pa.Array:
        """Return the destination cell for each (partition, position) after permuting the partition.

        The permutation is over positions, so duplicate rows are assigned independently too.
        """
        partitions = partitions.to_numpy()
        positions = positions.to_numpy()
        cells = np.empty(len(partitions), np.int64)
        for start, end in pairwise(run_offsets(partitions)):
            partition = partitions[start]
            rng = np.random.default_rng([self.seed, partition, partition + 1])
            destinations = rng.permutation(segment_ids(self.row(partition)))
            cells[start:end] = destinations[positions[start:end]]
        return pa.array(cells)


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it using a uniform random permutation.

    Shard sizes differ by at most one row, and slots are consecutive from 0 in each shard. The
    result depends only on the data and `seed`, not on input order or partitioning. `df` is scanned
    three times and must return the same ids each time.

    Duplicate rows and rows with duplicate or null ids each get their own independent slot,
    regardless of how many there are. Other columns are unrestricted, but existing `shard` or `slot`
    columns are overwritten. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    ship_package(df.sparkSession)
    num_rows = df.count()
    num_partitions = max(1, isqrt(num_rows))
    partitioned, partition_sizes = assign_partitions(
        df, num_partitions, seed, id_column
    )

    # Cells are assigned to shards round-robin, so the larger cells are distributed evenly.
    num_cells = num_shards * -(-num_partitions // num_shards)
    cell_size, num_larger_cells = divmod(num_rows, num_cells)
    cell_sizes = cell_size + (np.arange(num_cells) < num_larger_cells)
    cell_udf = F.arrow_udf(
        CommunicationMatrix(partition_sizes, cell_sizes, seed).cells, "long"
    )

    assigned = (
        partitioned.withColumn("position", _random_rank("partition", seed, row_hash()))
        .withColumn("cell", cell_udf("partition", "position"))
        .withColumn(
            "place", _random_rank("cell", seed, F.col("partition"), F.col("position"))
        )
    )
    shard = F.col("cell") % num_shards
    preceding_cells = F.floor(F.col("cell") / num_shards)
    preceding_larger_cells = F.least(
        preceding_cells, F.ceil((num_larger_cells - shard) / num_shards)
    )
    slot = preceding_cells * cell_size + preceding_larger_cells + F.col("place")
    return unpack_row(assigned, shard=shard.cast("int"), slot=slot)


def assign_partitions(
    df: DataFrame, num_partitions: int, seed: int, id_column: str
) -> tuple[DataFrame, np.ndarray]:
    """Return each packed `row` with its `partition`, plus the roughly equal partition sizes.

    Rows are hash-partitioned by id. Rows in partitions skewed by a hot id are then redistributed
    individually.
    """

    def hash_partition(*keys: str) -> Column:
        return F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(num_partitions)).alias(
            "partition"
        )

    partitioned = df.select(pack_row(), hash_partition(id_column))
    sizes = _partition_sizes(partitioned, num_partitions)
    skewed_partitions = np.flatnonzero(sizes > 2 * sizes.mean() + _SLACK_ROWS)
    if not len(skewed_partitions):
        return partitioned, sizes
    is_skewed = F.col("partition").isin(skewed_partitions.tolist())
    numbered = _number_duplicates(partitioned.filter(is_skewed), num_partitions)
    rebalanced = numbered.select("row", hash_partition("content", "copy"))
    sizes[skewed_partitions] = 0
    return partitioned.filter(~is_skewed).unionByName(
        rebalanced
    ), sizes + _partition_sizes(rebalanced, num_partitions)


def _partition_sizes(partitioned: DataFrame, num_partitions: int) -> np.ndarray:
    sizes = np.zeros(num_partitions, np.int64)
    for partition, size in partitioned.groupBy("partition").count().collect():
        sizes[partition] = size
    return sizes


def _number_duplicates(df: DataFrame, num_salts: int) -> DataFrame:
    """Add a 1-based `copy` number within each `content` hash, using salting to avoid skew."""
    row_id = F.monotonically_increasing_id().alias("ticket")
    group_keys = ["content", "salt"]
    with_ids = materialize(df.select("row", row_hash().alias("content"), row_id))
    salted = with_ids.withColumn("salt", F.pmod(F.xxhash64("ticket"), F.lit(num_salts)))
    running_count = F.sum("count").over(Window.partitionBy("content").orderBy("salt"))
    salt_offsets = (
        salted.groupBy(*group_keys)
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy("ticket"))
    return salted.join(salt_offsets, group_keys).withColumn(
        "copy", F.col("earlier") + row_number
    )


def _random_rank(group_column: str, seed: int, *keys: Column) -> Column:
    window_spec = Window.partitionBy(group_column).orderBy(
        F.xxhash64(F.lit(seed), *keys), *keys
    )
    return F.row_number().over(window_spec) - 1


def write_shards(df: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Shuffle `df` and write it as Parquet partitioned by `shard`, each file sorted by `slot`."""
    shuffled = shuffle_into_shards(df, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    shuffled.write.partitionBy("shard").parquet(path)
