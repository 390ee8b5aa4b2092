"""Near-duplicate document clustering using BagMinHash LSH and exact weighted Jaccard similarity.

Identical texts are first deduplicated into a single *node*. Nodes whose signatures match in a band
share a *bucket*. Enumerating all pairs in a bucket is quadratic, and a cluster only needs a
spanning tree, so edges are found in three passes, each handling what earlier ones left unresolved:

1. Salt each node's largest buckets into small blocks and find the best match for each cluster.
   This pass is linear and repeats until large groups of duplicates are almost fully merged.
2. Compare nodes that could still connect two clusters against their whole bucket, in bounded-size
   tiles. Buckets around the same cluster may be merged. Each tile emits a spanning forest of
   candidate pairs.
3. If a candidate pair fails verification, also check the pairs that were skipped because of it.

Every candidate pair is verified against the full texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumecast.llm import tiles
from plumecast.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from plumecast.llm.bagminhash import (
    Bags,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from plumecast.llm.components import merge_components, empty_labels, with_label
from plumecast.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_to_doc_id,
    doc_key_columns,
    materialize,
    deduplicate_by_key,
    pack_row,
    row_hash,
    get_shuffle_partitions,
    text_or_empty,
    unpack_row,
)
from plumecast.session import ship_package

_SLICE_BYTES = 2**18
_SKETCH_ROWS = 256
# Repeat the linear pass while it still finds edges and any grid would exceed this many rows.
_SMALL_GRID_ROWS = 4

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Link texts whose shingle multisets have a weighted Jaccard of at least `threshold`.

    With the default bands, the LSH false negative rate is 5e-6 at a similarity of 0.8 and 6e-9 at
    0.85. There is no other source of false negatives. `tile_nodes` bounds the time and memory per
    tile and does not affect recall for texts that share a bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_registers: int = 6
    tile_nodes: int = 256

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `class_id`, the minimum id in its connected component.

        Null, empty and blank texts form one cluster. A text shorter than a shingle only matches
        texts with the same words. Null ids sort last, and duplicate rows are preserved. Other
        columns are not read, and empty input returns an empty result.
        """
        nodes = self._labelled_nodes(documents)
        min_keys = materialize(
            nodes.groupBy("label").agg(F.min("doc_key").alias("first"))
        )
        clusters = nodes.join(min_keys, "label").select(
            "digest", key_to_doc_id("first").alias("class_id")
        )
        return (
            documents.select("doc_id", _text_digest())
            .join(clusters, "digest")
            .drop("digest")
        )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Keep one unchanged row per cluster: the lowest `doc_id`, even if that id is duplicated."""
        min_key = F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
        canonical_keys = (
            self._labelled_nodes(documents)
            .groupBy("label")
            .agg(min_key)
            .select("first.*")
        )
        canonical_rows = documents.select(pack_row(), *doc_key_columns()).join(
            canonical_keys, DOC_KEY_COLUMNS, "left_semi"
        )
        return unpack_row(
            deduplicate_by_key(canonical_rows, DOC_KEY_COLUMNS, row_hash())
        )

    def _labelled_nodes(self, documents: DataFrame) -> DataFrame:
        """Return the digest, lowest document key and cluster label of each distinct text."""
        ship_package(documents.sparkSession)
        texts = documents.select(
            *doc_key_columns(), _text_digest(), text_or_empty().alias("text")
        )
        nodes = materialize(self._nodes(texts))
        members = materialize(_shared_buckets(nodes))
        candidates = nodes.drop("digest", "buckets").join(
            members.select("node").distinct(), "node", "left_semi"
        )
        candidates = deduplicate_by_key(
            texts.join(candidates, DOC_KEY_COLUMNS), DOC_KEY_COLUMNS, F.col("node")
        )
        labels = self._labels(
            members, materialize(candidates["node", "size", "bitmap", "text"])
        )
        return with_label(
            nodes.select("node", "digest", *DOC_KEY_COLUMNS), labels, "node", "label"
        )

    def _labels(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        members = tiles.with_pruning_flags(
            members, self._reaches(members, candidates), self.tile_nodes
        )
        labels = empty_labels(members.sparkSession)
        labelled = members.withColumn("label", F.col("node"))

        def run_pass(
            tiled: DataFrame, dedup_keys: list[str], spanning: bool = True
        ) -> DataFrame:
            nonlocal labels, labelled
            pairs = _select_best_proposals(
                self._proposals(tiled, candidates, spanning), *dedup_keys
            )
            checked_pairs = self._verified(pairs, candidates)
            labels = merge_components(labels, checked_pairs.filter("linked"))
            labelled = with_label(members, labels, "node", "label")
            return checked_pairs

        while True:
            checked_pairs = run_pass(
                tiles.salted_blocks(labelled, self.tile_nodes), dedup_keys=["right"]
            )
            grids = tiles.plan_grids(labelled, self.tile_nodes)
            if (
                grids.filter(grids.rows > _SMALL_GRID_ROWS).isEmpty()
                or checked_pairs.filter("linked").isEmpty()
            ):
                break

        tiled = materialize(tiles.grid_tiles(labelled, grids, self.tile_nodes))
        rejected_pairs = run_pass(tiled, dedup_keys=["left", "right"]).filter(
            "NOT linked"
        )
        if not rejected_pairs.isEmpty():
            # A spanning forest only splits at rejected edges, so each fragment contains an endpoint.
            endpoints = rejected_pairs.select(
                F.explode(F.array("left", "right")).alias("label")
            )
            tiled, endpoints = (
                with_label(df, labels, "label", "label") for df in (tiled, endpoints)
            )
            run_pass(
                tiled.join(endpoints, "label", "semi"),
                ["left_node", "right_node"],
                spanning=False,
            )
        return labels

    def _nodes(self, texts: DataFrame) -> DataFrame:
        sketches = texts.mapInArrow(
            self._sketch,
            "doc_key long, variant long, digest binary, size long, buckets array<long>, "
            "bitmap binary",
        )
        first_values = [
            F.first(name).alias(name)
            for name in ("variant", "size", "buckets", "bitmap")
        ]
        deduplicated = sketches.groupBy("digest").agg(
            F.min("doc_key").alias("doc_key"), *first_values
        )
        return deduplicated.withColumn("node", F.monotonically_increasing_id())

    def _sketch(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            for offset in range(0, batch.num_rows, _SKETCH_ROWS):
                chunk = batch.slice(offset, _SKETCH_ROWS)
                bags = build_shingle_bags(chunk["text"], self.shingle_words)
                yield pa.record_batch(
                    {
                        **{name: chunk[name] for name in (*DOC_KEY_COLUMNS, "digest")},
                        "size": bags.sizes(),
                        "buckets": self._buckets(bags),
                        "bitmap": tiles.parity_bitmaps(bags),
                    }
                )

    def _buckets(self, bags: Bags) -> pa.Array:
        """Hash each band per size class, from the bag's smallest possible match to its own size."""
        registers = compute_signatures(bags, self.bands * self.band_registers)
        band_hashes = (
            mix64(registers).reshape(-1, self.bands, self.band_registers).sum(axis=2)
        )
        min_classes = tiles.size_class(
            np.ceil(bags.sizes() * (self.threshold - tiles.ROUNDING_TOLERANCE))
        )
        class_counts = tiles.size_class(bags.sizes()) - min_classes + 1
        buckets = mix64(
            band_hashes[segment_ids(class_counts)]
            + concat_ranges(min_classes, class_counts).astype(np.uint64)[:, None]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(class_counts) * self.bands, buckets.view("i8").ravel()
        )

    def _reaches(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """For nodes in oversized buckets, compute the maximum size of a match among those nodes.

        Shingles unique to one node cannot be in any intersection, and the remaining shingles must
        still account for `threshold` of the union.
        """
        hot_bucket_nodes = (
            members.filter(F.col("members") > self.tile_nodes).select("node").distinct()
        )
        hot_bucket_nodes = candidates.select("node", "size", "text").join(
            hot_bucket_nodes, "node", "left_semi"
        )
        unshared_counts = (
            hot_bucket_nodes.mapInArrow(
                self._list_shingles, "shingle long, nodes long, node long, count long"
            )
            .groupBy("shingle")
            .agg(
                *map(F.expr, ("sum(nodes) nodes", "max(node) node", "max(count) count"))
            )
            .filter("nodes = 1")
            .groupBy("node")
            .agg(F.sum("count").alias("alone"))
        )
        max_overlap = F.col("size") - F.zeroifnull("alone")
        max_match_size = (
            max_overlap / (self.threshold - tiles.ROUNDING_TOLERANCE)
            + max_overlap
            - F.col("size")
        )
        node_stats = hot_bucket_nodes.join(unshared_counts, "node", "left")
        return materialize(
            node_stats.select("node", "size", max_match_size.alias("reach"))
        )

    def _list_shingles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each batch's distinct shingles with their node count and one containing node."""
        for batch in slice_batches(batches, "text", 16 * _SLICE_BYTES):
            bags = build_shingle_bags(batch["text"], self.shingle_words)
            hashes, first_indices, node_counts = np.unique(
                bags.elements, return_index=True, return_counts=True
            )
            node_ids = batch["node"].take(
                segment_ids(np.diff(bags.offsets))[first_indices]
            )
            columns = [
                hashes.view(np.int64),
                node_counts,
                node_ids,
                bags.counts[first_indices],
            ]
            yield pa.record_batch(columns, ["shingle", "nodes", "node", "count"])

    def _proposals(
        self, tiled: DataFrame, candidates: DataFrame, spanning: bool
    ) -> DataFrame:
        generate_pairs = partial(
            tiles.propose_links, threshold=self.threshold, spanning=spanning
        )
        return (
            tiled.join(candidates.drop("text"), "node")
            .select(
                "node", "label", "is_passive", "size", "bitmap", F.inline_outer("tiles")
            )
            .repartition(get_shuffle_partitions(tiled.sparkSession), "tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(generate_pairs, tiles.PROPOSAL_SCHEMA)
        )

    def _verified(self, pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            texts = candidates.selectExpr(
                f"node AS {side}_node", f"text AS {side}_text"
            )
            pairs = pairs.join(texts, f"{side}_node")
        checked_pairs = pairs.mapInArrow(
            self._verify, "left long, right long, linked boolean"
        )
        return materialize(checked_pairs)

    def _verify(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "left_text", _SLICE_BYTES):
            left = build_shingle_bags(batch["left_text"], self.shingle_words)
            right = build_shingle_bags(batch["right_text"], self.shingle_words)
            is_match = weighted_jaccard(left, right) >= self.threshold
            yield batch.select(["left", "right"]).append_column(
                "linked", pa.array(is_match)
            )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, deduplicating buckets with identical node sets."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    membership_hash = F.bit_xor(F.xxhash64("node")).alias("roster")
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"), membership_hash
    )
    by_membership = bucket_stats.filter("members > 1").groupBy("members", "roster")
    return members.join(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("roster"), "bucket"
    )


def _select_best_proposals(pairs: DataFrame, *keys: str) -> DataFrame:
    closest_pair = F.min(
        F.struct("distance", "left", "right", "left_node", "right_node")
    )
    return pairs.groupBy(*keys).agg(closest_pair.alias("best")).select("best.*")
