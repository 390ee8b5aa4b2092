"""Detect exact and near-duplicate copies of benchmark items in documents.

A sliding window with the same word count as an item scans every document. Each window's SimHash is
looked up in a multi-index of item SimHashes, and candidates are verified with the exact weighted
Jaccard similarity of their shingles. Words are lowercased alphanumeric sequences. Shingles are
weighted by character count, which downweights phrases of short, common words.

A window can only reach the threshold if at least that fraction of its weight comes from shingles
found in items of its size. This prefilter discards nearly all windows before fingerprinting.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plumecast.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_batches,
    span_hashes,
)
from plumecast.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_to_doc_id,
    doc_key_columns,
    materialize,
    pack_row,
    text_or_empty,
    unpack_row,
)
from plumecast.llm.simhash import HammingIndex, compute_simhashes
from plumecast.llm.words import split_words
from plumecast.session import ship_package

_SLICE_BYTES = 2**19
_CHUNK_SHINGLES = 2**15
_MATCH_FIELDS = "similarity double, hamming long, start long, end long"
_MATCH_SCHEMA = f"doc_key long, variant long, item_id long, {_MATCH_FIELDS}"


class Shingles(NamedTuple):
    """Shingles for a batch of texts. Text `i` spans `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        words = split_words(texts, np.strings.isalnum)
        counts = np.maximum(np.diff(words.offsets) - shingle_words + 1, 0)
        start_indices = concat_ranges(words.offsets[:-1], counts)
        end_indices = start_indices + shingle_words
        char_offsets = lengths_to_offsets(words.lengths)
        return cls(
            span_hashes(words.hashes, start_indices, end_indices),
            char_offsets[end_indices] - char_offsets[start_indices],
            words.starts[start_indices],
            (words.starts + words.lengths)[end_indices - 1],
            lengths_to_offsets(counts),
        )

    def fingerprints(self, start_indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        indices = concat_ranges(start_indices, sizes)
        return compute_simhashes(
            self.hashes[indices], self.weights[indices], lengths_to_offsets(sizes)
        )

    def bag(self, start: int, size: int) -> Counter[int]:
        """Return the total weight of each distinct shingle in the given range."""
        span = slice(start, start + size)
        totals = Counter()
        for shingle, weight in zip(
            self.hashes[span].tolist(), self.weights[span].tolist()
        ):
            totals[shingle] += weight
        return totals


@dataclass(frozen=True)
class Decontaminator:
    """Match windows to benchmark items with a weighted Jaccard similarity of at least `threshold`.

    All pairs whose 64-bit SimHashes are within Hamming distance `radius` are verified. The default
    finds every exact copy and has 99.9% recall at the default threshold. The benchmark is broadcast
    in blocks of `block_characters`. Each block needs one scan; block size does not affect results.
    """

    shingle_words: int = 3
    threshold: float = 0.8
    radius: int = 19
    block_characters: int = 2**23

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the most similar window per `doc_id` and leaked `item_id`, leftmost on ties.

        Rows include `similarity`, the SimHash `hamming` distance, and `start` and `end` in code
        points. A document shorter than an item is treated as one window. Null texts, and texts and
        items shorter than one shingle, never match. Duplicate rows in either input count once, and
        null ids are preserved. Other columns are not read. If either input is empty, so is the result.
        """
        sort_key = F.struct(-F.col("similarity"), "start", "end", "hamming")
        best = F.min_by(
            F.struct("similarity", "hamming", "start", "end"), sort_key
        ).alias("best")
        best_matches = (
            self._matches(documents, benchmark)
            .groupBy(*DOC_KEY_COLUMNS, "item_id")
            .agg(best)
        )
        return best_matches.select(key_to_doc_id().alias("doc_id"), "item_id", "best.*")

    def drop(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that match a benchmark item, leaving other rows unchanged."""
        contaminated_keys = (
            self._matches(documents, benchmark).select(*DOC_KEY_COLUMNS).distinct()
        )
        keyed_rows = documents.select(pack_row(), *doc_key_columns())
        return unpack_row(
            keyed_rows.join(
                materialize(contaminated_keys), DOC_KEY_COLUMNS, "left_anti"
            )
        )

    def _matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        spark = documents.sparkSession
        ship_package(spark)
        texts = documents.select(*doc_key_columns(), text_or_empty().alias("text"))
        match_dfs = []
        for items in self._blocks(benchmark):
            index = spark.sparkContext.broadcast(_BenchmarkIndex(items, self))
            match_dfs.append(
                materialize(
                    texts.mapInArrow(partial(_scan, index=index), _MATCH_SCHEMA)
                )
            )
            index.destroy()
        return reduce(DataFrame.unionByName, match_dfs)

    def _blocks(self, benchmark: DataFrame) -> Iterator[list[Row]]:
        """Yield at least one block. Only single-item blocks may exceed `block_characters`."""
        items = benchmark.select(
            F.col("item_id").cast("long"), text_or_empty().alias("text")
        )
        block, char_count = [], 0
        for item in items.toLocalIterator():
            if block and char_count + len(item.text) > self.block_characters:
                yield block
                block, char_count = [], 0
            block.append(item)
            char_count += len(item.text) + 1
        yield block


class _BenchmarkIndex:
    """Search index for one block of benchmark items."""

    def __init__(self, items: list[Row], settings: Decontaminator):
        self.settings = settings
        texts = pa.array([item.text for item in items], pa.string())
        self.shingles = Shingles.of(texts, settings.shingle_words)
        sizes = np.diff(self.shingles.offsets)
        self.item_ids = pa.array([item.item_id for item in items], pa.int64()).filter(
            sizes > 0
        )
        self.firsts = self.shingles.offsets[:-1][sizes > 0]
        self.sizes = sizes[sizes > 0]
        simhashes = [
            self.shingles.fingerprints(*chunk)
            for chunk in _chunk_shingle_runs(self.firsts, self.sizes)
        ]
        self.fingerprints = HammingIndex(np.concatenate(simhashes), settings.radius)

        # Index distinct (shingle, item size) pairs, with a sparse bitmap to prefilter lookups.
        item_sizes = np.repeat(sizes, sizes).astype(np.uint64)
        entries = np.unique(
            np.stack([self.shingles.hashes, item_sizes], axis=1), axis=0
        )
        self.known = entries[:, 0].copy()
        self.known_sizes = entries[:, 1].astype(np.int64)
        self.flag_shift = np.uint64(60 - len(entries).bit_length())
        self.flags = np.zeros(2 ** (64 - int(self.flag_shift)), bool)
        self.flags[self.known >> self.flag_shift] = True
        self.lightest = np.full(sizes.max(initial=0) + 1, np.inf)
        weights = np.diff(
            lengths_to_offsets(self.shingles.weights)[self.shingles.offsets]
        )
        np.minimum.at(self.lightest, sizes, weights)

    def windows(self, shingles: Shingles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, length and item size of each candidate window, in shingles."""
        hits = np.flatnonzero(
            self.flags[(shingles.hashes >> self.flag_shift).view(np.int64)]
        )
        entry_starts = self.known.searchsorted(shingles.hashes[hits])
        counts = self.known.searchsorted(shingles.hashes[hits], "right") - entry_starts
        # Encode matches as size * stride + position so one sorted array covers all item sizes.
        stride = len(shingles.hashes) + len(self.lightest)
        keys = np.sort(
            self.known_sizes[concat_ranges(entry_starts, counts)] * stride
            + hits[segment_ids(counts)]
        )
        sizes, positions = np.divmod(keys, stride)
        matched_cumsum = lengths_to_offsets(shingles.weights[positions])
        min_fraction = self.settings.threshold * (1 - 1e-9)

        lookahead_weights = (
            matched_cumsum[keys.searchsorted(keys + sizes)] - matched_cumsum[:-1]
        )
        anchors = np.flatnonzero(
            lookahead_weights >= min_fraction * self.lightest[sizes]
        )
        sizes = sizes[anchors]
        positions = positions[anchors]
        row_indices = shingles.offsets.searchsorted(positions, "right") - 1
        min_starts = np.maximum(positions - sizes + 1, shingles.offsets[row_indices])
        max_starts = np.maximum(
            np.minimum(positions, shingles.offsets[row_indices + 1] - sizes), min_starts
        )
        min_starts = sizes * stride + min_starts
        max_starts = sizes * stride + max_starts
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        start_keys = concat_ranges(min_starts, max_starts - min_starts + 1)

        sizes, starts = np.divmod(start_keys, stride)
        text_ends = shingles.offsets[shingles.offsets.searchsorted(starts, "right")]
        lengths = np.minimum(sizes, text_ends - starts)
        matched_weights = matched_cumsum[keys.searchsorted(start_keys + lengths)]
        matched_weights -= matched_cumsum[keys.searchsorted(start_keys)]
        weight_cumsum = lengths_to_offsets(shingles.weights)
        weights = weight_cumsum[starts + lengths] - weight_cumsum[starts]
        is_candidate = matched_weights >= min_fraction * np.maximum(
            weights, self.lightest[sizes]
        )
        return starts[is_candidate], lengths[is_candidate], sizes[is_candidate]

    def matches(self, shingles: Shingles) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield verified matches: first and last shingle, item index, Hamming distance, similarity."""
        for starts, lengths, sizes in _chunk_shingle_runs(*self.windows(shingles)):
            candidates = self.fingerprints.search(
                shingles.fingerprints(starts, lengths)
            )
            for window_idx, item_idx, distance in zip(*candidates):
                if self.sizes[item_idx] != sizes[window_idx]:
                    continue
                start = starts[window_idx]
                length = lengths[window_idx]
                window_weights = shingles.bag(start, length)
                item_weights = self.shingles.bag(
                    self.firsts[item_idx], self.sizes[item_idx]
                )
                intersection = (window_weights & item_weights).total()
                similarity = intersection / (
                    window_weights.total() + item_weights.total() - intersection
                )
                if similarity >= self.settings.threshold:
                    yield start, start + length - 1, item_idx, int(distance), similarity


def _chunk_shingle_runs(
    starts: np.ndarray, lengths: np.ndarray, *extra_columns: np.ndarray
) -> Iterator[tuple]:
    """Split shingle ranges into chunks small enough to fingerprint in one call."""
    split_indices = np.flatnonzero(np.diff(lengths.cumsum() // _CHUNK_SHINGLES)) + 1
    return zip(
        *(
            np.split(column, split_indices)
            for column in (starts, lengths, *extra_columns)
        )
    )


def _scan(
    batches: Iterable[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    benchmark_index: _BenchmarkIndex = index.value
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingles = Shingles.of(batch["text"], benchmark_index.settings.shingle_words)
        if matches := list(benchmark_index.matches(shingles)):
            first_indices, last_indices, item_indices, distances, similarities = map(
                np.array, zip(*matches)
            )
            row_indices = shingles.offsets.searchsorted(first_indices, "right") - 1
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS},
                    "item_id": benchmark_index.item_ids.take(item_indices),
                    "similarity": similarities,
                    "hamming": distances,
                    "start": shingles.starts[first_indices],
                    "end": shingles.ends[last_indices],
                }
            )
