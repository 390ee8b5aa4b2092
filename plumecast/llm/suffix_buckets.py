"""Task-local suffix bucketing: anchor-based text splitting and bucket-pointer refinement."""

from typing import NamedTuple

import numpy as np

from plumecast.llm.arrays import segment_ids, concat_ranges, run_offsets, span_hashes

_INITIAL_GRAM = 8


class Pieces(NamedTuple):
    """Runs of consecutive windows with the same anchor. `starts` are relative to each text.

    `recurs` flags pieces whose anchor occurs more than once; only these can hold duplicate windows.
    """

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Pieces:
    """Group all `window`-byte substrings by anchor, their minimum q-gram hash (minimizer).

    Identical windows have the same anchor regardless of position. Adjacent windows usually share
    an anchor too, so one piece covers up to `window` windows. Windows never cross text boundaries.
    """
    hashes = span_hashes(data, slice(max(len(data) - gram + 1, 0)), slice(gram, None))
    anchors, covered_bytes = hashes, gram
    while covered_bytes < window:
        step = min(covered_bytes - gram + 1, window - covered_bytes)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered_bytes += step

    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[run_offsets(anchors)] = is_boundary[offsets] = is_boundary[
        window_ends
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    piece_counts = np.where(
        boundaries[:-1] < window_ends[text_indices],
        -(-np.diff(boundaries) // window),
        0,
    )
    run_ids = segment_ids(piece_counts)
    starts = boundaries[run_ids] + window * concat_ranges(0, piece_counts)
    window_counts = np.minimum(boundaries[run_ids + 1] - starts, window)
    # An anchor is repeated if it is a window's first q-gram and the next window still has it.
    leading_anchors = np.flatnonzero(hashes[: len(anchors)] == anchors)
    is_repeated = leading_anchors.searchsorted(starts) < leading_anchors.searchsorted(
        starts + window_counts - 1
    )
    text_indices = text_indices[run_ids]
    return Pieces(
        text_indices,
        starts - offsets[text_indices],
        window_counts,
        anchors[starts].view(np.int64),
        is_repeated,
    )


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in a suffix array sorted on the first `depth` bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are bucketed by their
    first q-gram, then each bucket is split by the pointers of the suffixes at a later offset.
    Pointers are updated in place, so each pass builds on all earlier splits and doubles the depth.
    Singleton buckets are skipped in later passes. The input is zero-padded at the end.
    """
    sorted_depth = min(_INITIAL_GRAM, depth)
    size = len(data) + depth
    padded = np.concatenate([data, np.zeros(depth + _INITIAL_GRAM, np.uint8)])
    grams = np.ndarray(size, ">u8", padded, strides=1) >> np.uint64(
        64 - 8 * sorted_depth
    )
    pointers = np.zeros(size, np.int64)
    tied_suffixes = _split_buckets(pointers, np.arange(size), grams)
    while sorted_depth < depth and len(tied_suffixes):
        offset = min(sorted_depth, depth - sorted_depth)
        next_pointers = pointers.take(tied_suffixes + offset, mode="clip")
        tied_suffixes = _split_buckets(
            pointers, tied_suffixes, pointers[tied_suffixes] * size + next_pointers
        )
        sorted_depth += offset
    return pointers[: len(data)]


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort whole buckets by `keys`, update `pointers` in place, and return suffixes still tied."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    offsets = run_offsets(keys[order])
    starts, sizes = offsets[:-1], np.diff(offsets)
    parent_buckets = pointers[suffixes[starts]]
    parent_offsets = run_offsets(parent_buckets)
    parent_starts = np.repeat(starts[parent_offsets[:-1]], np.diff(parent_offsets))
    pointers[suffixes] = np.repeat(parent_buckets + starts - parent_starts, sizes)
    return suffixes[np.repeat(sizes > 1, sizes)]


def find_first_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and window count of each run of first occurrences in `data`."""
    positions = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    buckets = bucket_pointers(data, window)[positions]
    min_positions = np.full(len(data) + window, len(data))
    np.minimum.at(min_positions, buckets, positions)
    first_occurrences = positions[min_positions[buckets] == positions]
    run_boundaries = run_offsets(first_occurrences - np.arange(len(first_occurrences)))
    starts = first_occurrences[run_boundaries[:-1]]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return text_indices, starts - offsets[text_indices], np.diff(run_boundaries)
