"""Candidate pair generation for large buckets, using bounded-size tiles and pruning.

Each tile compares its *probe* nodes with its *target* nodes using parity bitmaps of their shingles
instead of the text. The Hamming distance between two bitmaps is a lower bound on the number of
differing shingles, so the bitmap filter prunes pairs without false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumecast.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    align_batches_to_groups,
)
from plumecast.llm.bagminhash import Bags
from plumecast.llm.corpus import materialize

PROPOSAL_SCHEMA = (
    "left long, right long, left_node long, right_node long, distance double"
)
ROUNDING_TOLERANCE = 1e-9

_BLOCKS_PER_NODE = 4
_BITS_PER_SHINGLE = 4
_BITMAP_BITS = (2**9, 2**19)


def size_class(sizes: np.ndarray) -> np.ndarray:
    """Return ceil(log2(size)) for each size, treating 0 as 1."""
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)


def parity_bitmaps(bags: Bags) -> pa.Array:
    """Build a bitmap of power-of-two width per bag, toggling one bit per shingle occurrence."""
    sizes = bags.sizes()
    widths = np.clip(_BITS_PER_SHINGLE << size_class(sizes), *_BITMAP_BITS)
    offsets = lengths_to_offsets(widths)
    rows = segment_ids(sizes)
    bit_positions = offsets[rows] + (
        bags.occurrences().view(np.int64) & (widths[rows] - 1)
    )
    parities = np.bincount(bit_positions, minlength=offsets[-1]).astype(np.uint8) & 1
    return binary_array(np.packbits(parities), offsets // 8)


def salted_blocks(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Assign each node to one tile of about `tile_nodes` nodes in each of its largest buckets."""
    by_size = Window.partitionBy("node").orderBy(F.desc("members"), "bucket")
    ranked = members.withColumn("place", F.row_number().over(by_size))
    block = _hash_partition(F.ceil(F.col("members") / tile_nodes))
    return ranked.filter(F.col("place") <= _BLOCKS_PER_NODE).select(
        "node",
        "label",
        F.lit(False).alias("is_passive"),
        F.array(_tile_assignment(block, block, F.lit(True), F.lit(True))).alias(
            "tiles"
        ),
    )


def with_pruning_flags(
    members: DataFrame, size_bounds: DataFrame, tile_nodes: int
) -> DataFrame:
    """Add the size-based pruning flags `short` and `aloof` for members of oversized buckets.

    `size_bounds` holds each node's `size` and `reach`, the maximum size of a matching node. The
    smaller node of any link has `reach >= size`, and the `tile_nodes` smallest such nodes are
    flagged `short`. A node is flagged `aloof` if its `reach` is below both its own size and the
    `short` size cutoff, meaning it can only link to `short` nodes.
    """
    members = members.join(size_bounds, "node", "left")
    size = F.col("size")
    max_match_size = F.when(F.col("members") > tile_nodes, F.col("reach"))
    size_rank = (
        F.row_number().over(Window.partitionBy("bucket").orderBy(size)).alias("place")
    )
    ranked = members.filter(max_match_size >= size).select(
        "bucket", size.alias("border"), size_rank
    )
    cutoffs = materialize(ranked.filter(F.col("place") == tile_nodes))
    cutoff = F.coalesce("border", F.lit(float("inf")))
    conditions = {
        "short": (max_match_size >= size) & (size < cutoff),
        "aloof": max_match_size < F.least(size, cutoff),
    }
    flags = (
        condition.eqNullSafe(True).alias(name) for name, condition in conditions.items()
    )
    with_cutoffs = members.join(cutoffs, "bucket", "left")
    return materialize(with_cutoffs.select("bucket", "node", "members", *flags))


def plan_grids(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Compute the grid `rows` needed to cover all cross-cluster links in buckets that may have any.

    Grid columns hold all members. Grid rows exclude `aloof` nodes and members of the `largest`
    cluster that are not `short`. This avoids quadratic cost for large groups of duplicates and for
    many documents that share one passage.
    """
    cluster_counts = members.groupBy("bucket", "members", "label").agg(
        F.count("*").alias("nodes"),
        F.count_if(~F.col("short") & ~F.col("aloof")).alias("ordinary"),
        F.count_if(~F.col("aloof")).alias("active"),
    )
    num_rows = F.ceil((F.sum("active") - F.max("ordinary")) / tile_nodes).alias("rows")
    largest_cluster = F.max_by("label", "ordinary").alias("largest")
    grids = (
        cluster_counts.filter("nodes < members")
        .groupBy("bucket")
        .agg(num_rows, largest_cluster)
    )
    return materialize(grids.filter("rows > 0"))


def grid_tiles(members: DataFrame, grids: DataFrame, tile_nodes: int) -> DataFrame:
    """Assign each member to the tiles of its grid column and, unless passive (target-only), its row."""
    is_passive = F.col("aloof") | ~F.col("short") & (F.col("label") == F.col("largest"))
    grid_members = _pool_buckets(
        members.join(grids, "bucket").withColumn("is_passive", is_passive), tile_nodes
    )
    num_rows = F.col("rows")
    num_columns = _grid_column_count(tile_nodes)
    is_passive = F.col("is_passive")
    node_row = F.when(is_passive, -1).otherwise(_hash_partition(num_rows))
    node_column = _hash_partition(num_columns)
    target_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: _tile_assignment(row, node_column, row == node_row, F.lit(True)),
    )
    probe_tiles = F.transform(
        F.array_remove(F.sequence(F.lit(0), num_columns - 1), node_column),
        lambda column: _tile_assignment(node_row, column, F.lit(True), F.lit(False)),
    )
    tiles = F.when(is_passive, target_tiles).otherwise(
        F.concat(target_tiles, probe_tiles)
    )
    return grid_members.select("node", "label", "is_passive", tiles.alias("tiles"))


def _pool_buckets(grid_members: DataFrame, tile_nodes: int) -> DataFrame:
    """Merge buckets with the same largest cluster into one grid if that reduces tile assignments.

    A large group of near-duplicates fills a bucket in every band with mostly the same nodes. A node
    appears once in the merged grid and is passive only if it is passive in all of its buckets, so
    every pair from the original buckets is still compared. Oversized buckets are merged separately
    from the rest because the `aloof` flag is only computed for them.
    """
    grid_members = materialize(
        grid_members.withColumn("is_crowded", F.col("members") > tile_nodes)
    )
    pool_keys = ["largest", "is_crowded"]
    num_rows = F.col("rows")
    num_other_columns = _grid_column_count(tile_nodes) - 1
    nodes = materialize(
        grid_members.groupBy(*pool_keys, "node", "label").agg(
            F.min("bucket").alias("bucket"),
            F.bool_and("is_passive").alias("is_passive"),
            F.sum(
                num_rows + F.when(~F.col("is_passive"), num_other_columns).otherwise(0)
            ).alias("apart"),
        )
    )
    num_active = F.count_if(~F.col("is_passive"))
    pools = nodes.groupBy(*pool_keys).agg(
        F.min("bucket").alias("bucket"),
        F.count("*").alias("members"),
        num_active.alias("active"),
        F.ceil(num_active / tile_nodes).alias("rows"),
        F.sum("apart").alias("apart"),
    )
    pooled_cost = F.col("members") * num_rows + F.col("active") * num_other_columns
    pools = materialize(pools.filter(pooled_cost < F.col("apart")))
    output_columns = ["bucket", "members", "rows", "node", "label", "is_passive"]
    pooled_members = nodes.drop("bucket").join(pools, pool_keys).select(*output_columns)
    return (
        grid_members.join(pools, pool_keys, "left_anti")
        .select(*output_columns)
        .unionByName(pooled_members)
    )


def propose_links(
    batches: Iterable[pa.RecordBatch], threshold: float, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield cross-cluster candidate pairs that pass the bitmap filter. Input must be sorted by tile.

    If `spanning` is set, each tile emits only enough pairs to connect those clusters.
    """
    for batch in align_batches_to_groups(batches, "tile"):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in ("node", "label", "is_passive", "size", "is_probe", "is_target")
        }
        candidate_pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
            tile = _Tile(
                bitmaps=_fold_bitmaps(batch["bitmap"][start:end]),
                **{name: column[start:end] for name, column in columns.items()},
            )
            for probe, targets, distances in tile.plausible_pairs(threshold, spanning):
                candidate_pairs.append(
                    (np.full(len(targets), start + probe), start + targets, distances)
                )
        probes, targets, distances = map(np.concatenate, zip(*candidate_pairs))
        labels, nodes = columns["label"], columns["node"]
        left = np.where(labels[probes] < labels[targets], probes, targets)
        right = probes + targets - left
        yield pa.record_batch(
            [labels[left], labels[right], nodes[left], nodes[right], distances],
            ["left", "right", "left_node", "right_node", "distance"],
        )


@dataclass(frozen=True)
class _Tile:
    node: np.ndarray
    label: np.ndarray
    is_passive: np.ndarray
    is_probe: np.ndarray
    is_target: np.ndarray
    size: np.ndarray
    bitmaps: np.ndarray

    def plausible_pairs(
        self, threshold: float, spanning: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        max_distance = (1 - threshold) / (1 + threshold) + ROUNDING_TOLERANCE
        labels = self.label.copy()
        for probe in np.flatnonzero(self.is_probe):
            # When both nodes are probes in the bucket, compare them once, from the smaller id.
            should_compare = self.is_passive | (self.node > self.node[probe])
            targets = np.flatnonzero(
                self.is_target & should_compare & (labels != labels[probe])
            )
            if not len(targets):
                continue
            target_sizes = self.size[targets]
            probe_size = self.size[probe]
            hamming_distances = np.bitwise_count(
                self.bitmaps[targets] ^ self.bitmaps[probe]
            ).sum(axis=1)
            distances = np.maximum(
                hamming_distances, np.abs(target_sizes - probe_size)
            ) / (target_sizes + probe_size)
            candidates = np.flatnonzero(distances <= max_distance)
            if not len(candidates):
                continue
            if spanning:
                candidates = candidates[np.argsort(distances[candidates])]
                merged_labels, nearest = np.unique(
                    labels[targets[candidates]], return_index=True
                )
                candidates = candidates[nearest]
                labels[np.isin(labels, merged_labels)] = labels[probe]
            yield probe, targets[candidates], distances[candidates]


def _grid_column_count(tile_nodes: int) -> Column:
    return F.ceil(F.col("members") / tile_nodes)


def _hash_partition(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_partitions)


def _tile_assignment(
    row: Column, column: Column, is_probe: Column, is_target: Column
) -> Column:
    tile = F.xxhash64("bucket", row.cast("long"), column.cast("long"))
    return F.struct(
        tile.alias("tile"), is_probe.alias("is_probe"), is_target.alias("is_target")
    )


def _fold_bitmaps(bitmaps: pa.Array) -> np.ndarray:
    """XOR-fold bitmaps to the width of the shortest and return them as rows of 64-bit words."""
    data, offsets = byte_view(bitmaps)
    width = np.diff(offsets).min()
    chunks = data.view(np.uint64).reshape(-1, width // 8)
    return np.bitwise_xor.reduceat(chunks, offsets[:-1] // width)
