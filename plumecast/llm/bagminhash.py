"""Build bags of word shingles and compute their BagMinHash signatures (Ertl, 2018)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plumecast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    span_hashes,
)
from plumecast.llm.words import non_blank, split_words


class Bags(NamedTuple):
    """Flattened multisets. Bag `i` has sorted distinct elements at `offsets[i]:offsets[i + 1]`."""

    elements: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.counts)[self.offsets])

    def occurrences(self) -> np.ndarray:
        """Hash each (element, occurrence index) pair so that the bags can be treated as sets."""
        occurrence_indices = concat_ranges(0, self.counts).astype(np.uint64)
        return mix64(
            np.repeat(self.elements, self.counts) + occurrence_indices * GOLDEN_GAMMA
        )


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Count each text's shingles of `shingle_size` lowercased, whitespace-delimited words.

    A shorter text yields one shingle, so no bag is empty. All texts without words have equal bags.
    """
    words = split_words(texts, non_blank)
    sizes = np.maximum(np.diff(words.offsets) - shingle_size + 1, 1)
    starts = concat_ranges(words.offsets[:-1], sizes)
    ends = np.minimum(starts + shingle_size, np.repeat(words.offsets[1:], sizes))
    shingles = span_hashes(words.hashes, starts, ends)
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Bags(
        shingles[boundaries[:-1]], np.diff(boundaries), boundaries.searchsorted(offsets)
    )


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Compute weighted Jaccard similarity per pair of bags: sum(min counts) / sum(max counts)."""
    intersection = np.empty(len(left.offsets) - 1, np.int64)
    for i, ((a, b), (c, d)) in enumerate(
        zip(pairwise(left.offsets), pairwise(right.offsets))
    ):
        right_idx = c + np.minimum(
            right.elements[c:d].searchsorted(left.elements[a:b]), d - c - 1
        )
        min_counts = np.minimum(left.counts[a:b], right.counts[right_idx])
        intersection[i] = min_counts[
            left.elements[a:b] == right.elements[right_idx]
        ].sum()
    return intersection / (left.sizes() + right.sizes() - intersection)


def compute_signatures(bags: Bags, num_registers: int) -> np.ndarray:
    """Compute one signature per bag. Registers match with probability equal to weighted Jaccard.

    Each element seeds a Poisson process, identical across bags, whose points have an arrival time,
    a weight level and a register. A bag accepts points with levels up to the element's count, and
    each register stores its minimum accepted time. Levels are split into (0, 1], (1, 2], (2, 4]...
    with one process per interval, so a count of w needs O(log w) processes. A process stops once
    its time reaches the bag's maximum register value, which for most elements takes one point.
    """
    num_intervals = np.frexp(bags.counts - 1)[1] + 1
    element_idx = segment_ids(num_intervals)
    interval_idx = concat_ranges(0, num_intervals)
    rates = np.exp2(np.maximum(interval_idx - 1, 0))
    accept_probs = (bags.counts[element_idx] - np.where(interval_idx, rates, 0)) / rates
    seeds = mix64(
        bags.elements[element_idx] + interval_idx.astype(np.uint64) * GOLDEN_GAMMA
    )
    rows = segment_ids(np.diff(bags.offsets))[element_idx]

    min_times = np.full((len(bags.offsets) - 1, num_registers), np.inf)
    last_times, num_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        # All bags draw in the same batch sizes, so a point's time is bit-identical across bags.
        draw_idx = np.arange(
            num_drawn, num_drawn + 1 + num_drawn // 2, dtype=np.uint64
        )[:, None]
        bits = mix64(seeds + draw_idx * GOLDEN_GAMMA)
        interarrival_times = -np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53)
        times = last_times + interarrival_times.cumsum(axis=0) / rates
        bits = mix64(bits)
        levels = (bits & np.uint64(2**32 - 1)) * 2.0**-32
        cols = (
            (bits >> np.uint64(32)) * np.uint64(num_registers) >> np.uint64(32)
        ).view(np.int64)
        accepted = np.where(levels < accept_probs, times, np.inf)
        np.minimum.at(
            min_times.ravel(), (rows * num_registers + cols).ravel(), accepted.ravel()
        )

        live = np.flatnonzero(times[-1] < min_times.max(axis=1)[rows])
        seeds = seeds[live]
        rows = rows[live]
        rates = rates[live]
        accept_probs = accept_probs[live]
        last_times = times[-1][live]
        num_drawn = num_drawn + len(draw_idx)
    return min_times.view(np.uint64)
