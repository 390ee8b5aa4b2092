"""Exact substring deduplication using a bucketed suffix array.

A *window* is a suffix truncated to the minimum repeat length. Shuffling every window would move
about 100x the corpus size, so windows are filtered in stages:

1. Bucket each window by one of its q-grams, its *anchor*, and shuffle only the anchors. Windows
   whose anchor occurs once are unique. The rest are duplicate *candidates* (column `suspects`).
2. Fetch the candidates' bytes as *pieces*, runs of windows with the same anchor. Deduplicate the
   pieces, keeping the earliest; map-side aggregation handles large groups of duplicates.
3. Sort whole buckets by bucket-pointer refinement and emit each window's first occurrence.
   Buckets too large for one task are instead split by a longer q-gram, and step 2 is repeated.
4. Remove the candidates that are not first occurrences from the text.

Hashes are used only for bucketing. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    align_batches_to_groups,
)
from plumecast.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    materialize,
    get_shuffle_partitions,
    text_or_empty,
)
from plumecast.llm.suffix_buckets import split_by_anchor, find_first_windows
from plumecast.session import ship_package

MIN_REPEAT_BYTES = 100
BUCKET_PIECES = 4096

# The q-gram length for each bucketing round, as a fraction of the window length.
_GRAM_SHARES = (0.32, 0.64, 0.88, 1.0)
_SLICE_BYTES = 2**17
_POSITION_SCHEMA = "doc_key long, variant long, start int"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

Batches = Iterable[pa.RecordBatch]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_pieces: int = BUCKET_PIECES,
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings may overlap, never span
    documents, and are matched against the original input. For each row, returns `doc_id`,
    `n_bytes`, the maximal removed `spans` (`start`, `end` exclusive) and the `kept` bytes. Text is
    processed as UTF-8 and a span may split a character; use `select_deduplicated_text` to get valid
    text. `bucket_pieces` limits per-task memory and does not affect the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts sharing an id are ordered arbitrarily but
    deterministically. Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("A repeat has at least two bytes")
    ship_package(documents.sparkSession)
    gram_lengths = sorted(
        {max(1, round(fraction * min_bytes)) for fraction in _GRAM_SHARES}
    )
    text_bytes = text_or_empty().cast("binary").alias("bytes")
    texts = documents.select(
        *doc_key_columns(), F.col("doc_id").cast("long"), text_bytes
    )

    candidates = materialize(
        _runs_by_document(
            _find_candidate_windows(texts, min_bytes, gram_lengths[0]), "suspects"
        )
    )
    segments = texts.join(candidates, DOC_KEY_COLUMNS).mapInArrow(
        partial(_extract_candidate_segments, window=min_bytes),
        f"{_POSITION_SCHEMA}, bytes binary",
    )
    first_occurrences = _find_first_occurrences(
        segments, min_bytes, gram_lengths, bucket_pieces
    )
    runs = materialize(
        candidates.join(
            _runs_by_document(first_occurrences, "firsts"), DOC_KEY_COLUMNS, "left"
        )
    )
    return texts.join(runs, DOC_KEY_COLUMNS, "left").mapInArrow(
        partial(_remove_repeats_in_batches, window=min_bytes),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def select_deduplicated_text(deduplicated: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` from `remove_repeats` output; partial characters become U+FFFD."""
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return deduplicated.select("doc_id", text.alias("text"))


def _runs_by_document(runs: DataFrame, output_column: str) -> DataFrame:
    collected_runs = F.collect_set(F.struct("start", "windows")).alias(output_column)
    return (
        runs.repartition(*DOC_KEY_COLUMNS).groupBy(*DOC_KEY_COLUMNS).agg(collected_runs)
    )


def _find_candidate_windows(texts: DataFrame, window: int, gram: int) -> DataFrame:
    # Salts depend on row order, so sort to keep them deterministic across task retries.
    anchors = texts.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
        partial(_emit_anchors, window=window, gram=gram),
        f"{_POSITION_SCHEMA}, windows int, anchor long, recurs boolean",
    )
    with_counts = anchors.withColumn(
        "copies", F.expr("count(*) OVER (PARTITION BY anchor)")
    )
    return with_counts.filter("recurs OR copies > 1").select(
        *DOC_KEY_COLUMNS, "start", "windows"
    )


def _emit_anchors(batches: Batches, window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Yield each piece's position and anchor, salting frequent anchors to avoid skew.

    Two pieces per batch are enough to detect a duplicate anchor, so any others are salted.
    """
    for batch in batches:
        position_batches, anchor_chunks = [], []
        for texts in slice_batches([batch], "bytes", _SLICE_BYTES):
            pieces = split_by_anchor(*byte_view(texts["bytes"]), window, gram)
            position_batches.append(
                _build_position_batch(
                    texts,
                    pieces.texts,
                    pieces.starts,
                    windows=pieces.windows.astype("i4"),
                )
            )
            anchor_chunks.append((pieces.anchors, pieces.recurs))
        anchors, is_repeated = map(np.concatenate, zip(*anchor_chunks))
        order = np.argsort(anchors)
        rows_to_salt = order[2:][anchors[order[2:]] == anchors[order[:-2]]]
        anchors[rows_to_salt] ^= rows_to_salt + 1
        is_repeated[rows_to_salt] = True
        anchor_batch = pa.concat_batches(position_batches).append_column(
            "anchor", pa.array(anchors)
        )
        yield anchor_batch.append_column("recurs", pa.array(is_repeated))


def _extract_candidate_segments(
    batches: Batches, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each maximal run of candidate windows."""
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        data, offsets = byte_view(batch["bytes"])
        starts, ends = _merge_ranges(
            *_flatten_runs(batch["suspects"], offsets), offsets
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        segments = _extract_byte_ranges(data, starts, ends - starts + window - 1)
        yield _build_position_batch(batch, rows, starts - offsets[rows], bytes=segments)


def _find_first_occurrences(
    segments: DataFrame, window: int, gram_lengths: list[int], bucket_pieces: int
) -> DataFrame:
    """Return the runs of windows in `segments` that have no earlier occurrence."""
    sortable_pieces = []
    for gram in gram_lengths:
        pieces = materialize(_distinct_pieces(segments, window, gram))
        # Once the q-gram spans the window, distinct windows share a bucket only on hash collisions.
        is_oversized = (F.col("count") > bucket_pieces) & F.lit(gram < window)
        oversized_buckets = materialize(
            pieces.groupBy("anchor").count().filter(is_oversized)
        )
        if oversized_buckets.isEmpty():
            sortable_pieces.append(pieces)
            break
        sortable_pieces.append(pieces.join(oversized_buckets, "anchor", "left_anti"))
        segments = pieces.join(oversized_buckets, "anchor", "left_semi")
    return (
        reduce(DataFrame.unionByName, sortable_pieces)
        .repartition(get_shuffle_partitions(segments.sparkSession), "anchor")
        .sortWithinPartitions("anchor", *DOC_KEY_COLUMNS, "start")
        .mapInArrow(
            partial(_deduplicate_buckets, window=window),
            f"{_POSITION_SCHEMA}, windows int",
        )
    )


def _distinct_pieces(segments: DataFrame, window: int, gram: int) -> DataFrame:
    pieces = segments.select(*DOC_KEY_COLUMNS, "start", "bytes").mapInArrow(
        partial(_split_segments, window=window, gram=gram),
        f"{_POSITION_SCHEMA}, anchor long, bytes binary",
    )
    first_position = F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("place")
    return (
        pieces.groupBy("anchor", "bytes")
        .agg(first_position)
        .select("anchor", "place.*", "bytes")
    )


def _split_segments(
    batches: Batches, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        data, offsets = byte_view(batch["bytes"])
        rows, starts, window_counts, anchors, _ = split_by_anchor(
            data, offsets, window, gram
        )
        piece_bytes = _extract_byte_ranges(
            data, offsets[rows] + starts, window_counts + window - 1
        )
        starts = batch["start"].to_numpy()[rows] + starts
        yield _build_position_batch(
            batch, rows, starts, anchor=anchors, bytes=piece_bytes
        )


def _deduplicate_buckets(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(
        slice_batches(batches, "bytes", _SLICE_BYTES), "anchor"
    ):
        rows, starts, window_counts = find_first_windows(
            *byte_view(batch["bytes"]), window
        )
        starts = batch["start"].to_numpy()[rows] + starts
        yield _build_position_batch(
            batch, rows, starts, windows=window_counts.astype(np.int32)
        )


def _remove_repeats_in_batches(
    batches: Batches, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes", 8 * _SLICE_BYTES):
        data, offsets = byte_view(batch["bytes"])
        candidate_starts, candidate_ends = _flatten_runs(batch["suspects"], offsets)
        first_starts, first_ends = _flatten_runs(batch["firsts"], offsets)
        # Subtract first occurrences from the candidate ranges: duplicates start where they end.
        starts = np.sort(np.concatenate([candidate_starts, first_ends]))
        ends = np.sort(np.concatenate([candidate_ends, first_starts]))
        starts, ends = _merge_ranges(
            starts[starts < ends], ends[starts < ends] + window - 1, offsets
        )

        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_bytes = np.delete(data, concat_ranges(starts, ends - starts))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans, _SPANS_TYPE),
                "kept": binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def _build_position_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, **extra_columns
) -> pa.RecordBatch:
    doc_keys = {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS}
    return pa.record_batch(
        {**doc_keys, "start": starts.astype(np.int32), **extra_columns}
    )


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _flatten_runs(
    run_lists: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, batch-relative starts and ends of the documents' disjoint window runs."""
    runs = run_lists.flatten()
    doc_starts = np.repeat(
        offsets[:-1], run_lists.value_lengths().fill_null(0).to_numpy()
    )
    starts = doc_starts + runs.field("start").to_numpy()
    return np.sort(starts), np.sort(starts + runs.field("windows").to_numpy())


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ranges that are adjacent or overlapping within the same document."""
    rows = np.searchsorted(offsets, starts, "right")
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
