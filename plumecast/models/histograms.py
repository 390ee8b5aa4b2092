"""NumPy routines for forest training: building histograms from row blocks and choosing splits.

A histogram has one cell per node, feature and bin. Each cell is a complex number holding the total
row weight (real) and weighted label sum (imaginary), so one pass accumulates both. Both parts are
integers, which makes sums exact in any order.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy import ndarray

# Lookup table of bootstrap sample counts: the quantiles of a Poisson distribution with mean 1.
_DRAW_BITS = 16
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)]),
    (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS,
).astype(np.uint8)
# With fewer rows, marginalizing a joint histogram of two features costs more than the pass saved.
_ROWS_PER_PAIRED_CELL = 2
# Per-node row bitsets double in cost with every level. Deeper levels route rows individually.
_BITSET_LEVELS = 6


class TreeLevel(NamedTuple):
    """The nodes at one tree depth. The next level lists all smaller (lower-weight) children first.

    `totals` holds each node's sums and `parents` indexes the nodes that are split. For each parent,
    `cuts` holds its split as `feature * bins + bin`, `right_is_lighter` whether the right child is
    the smaller one, and `lighter` the smaller child's sums.
    """

    totals: ndarray
    parents: ndarray
    cuts: ndarray
    right_is_lighter: ndarray
    lighter: ndarray


class Sparse(NamedTuple):
    """A sparse histogram that omits empty cells, used for shuffling and storage."""

    shape: tuple[int, ...]
    filled: ndarray
    weights: ndarray
    sums: ndarray

    @classmethod
    def of(cls, histogram: ndarray) -> "Sparse":
        non_empty = histogram.real > 0
        cells = histogram.take(np.flatnonzero(non_empty))
        parts = (cells.real, cells.imag)
        downcast = (
            part.astype(np.min_scalar_type(int(part.max(initial=0)))) for part in parts
        )
        return cls(histogram.shape, np.packbits(non_empty), *downcast)

    def add_to(self, histogram: ndarray | None = None) -> ndarray:
        histogram = np.zeros(self.shape, complex) if histogram is None else histogram
        cells = np.empty(len(self.weights), complex)
        cells.real, cells.imag = self.weights, self.sums
        np.add.at(
            histogram.reshape(-1), np.flatnonzero(_unpack_bitset(self.filled)), cells
        )
        return histogram


def compute_bin_edges(values: ndarray, bins: int) -> ndarray:
    """Return at most `bins - 1` thresholds that split values into roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    edge_indices = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        # Resize bins from the remaining rows so that one frequent value cannot use up many bins.
        cumulative = counts.cumsum()
        edge_indices = []
        assigned = 0
        for bins_left in range(bins, 1, -1):
            last = np.searchsorted(
                cumulative, assigned + (len(values) - assigned) / bins_left
            )
            edge_indices.append(min(last, len(distinct) - 2))
            assigned = cumulative[edge_indices[-1]]
        edge_indices = np.unique(edge_indices)
    low = distinct[edge_indices]
    high = distinct[edge_indices + 1]
    return np.minimum(low / 2 + high / 2, np.nextafter(high, low))


def bootstrap_weights(hashes: ndarray, seed: int, tree_id: int) -> ndarray:
    """Derive a tree's bootstrap sample counts from row hashes, independent of partitioning."""
    factor = (
        np.random.default_rng([seed % 2**64, tree_id]).integers(2**64, dtype=np.uint64)
        | 1
    )
    return pick(_POISSON_TABLE, (hashes * factor >> 64 - _DRAW_BITS).view(np.int64))


def _pack_bitset(mask: ndarray) -> ndarray:
    """Pack a row mask into a bitset, padded to whole 64-bit words."""
    packed = np.packbits(mask)
    return np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.uint64)


def _unpack_bitset(bitset: ndarray) -> ndarray:
    return np.unpackbits(bitset.view(np.uint8)).view(bool)


def build_split_bitsets(
    codes: ndarray, bins: int, trees: Iterable[Sequence[TreeLevel]]
) -> ndarray:
    """Build a bitset per split of the rows that go right.

    Only splits in the top `_BITSET_LEVELS` levels of `trees` are initialized.
    """
    split_bitsets = np.empty(
        (len(codes) * bins, math.ceil(codes.shape[1] / 64)), np.uint64
    )
    upper_levels = (level for levels in trees for level in levels[:_BITSET_LEVELS])
    for split in {split for level in upper_levels for split in level.cuts.tolist()}:
        split_bitsets[split] = _pack_bitset(codes[split // bins] > split % bins)
    return split_bitsets


def get_smaller_child_rows(
    levels: Sequence[TreeLevel],
    weights: ndarray,
    split_bitsets: ndarray,
    codes: ndarray,
    bins: int,
) -> tuple[ndarray, ndarray]:
    """Return sampled rows and their node ids for the last level's smaller children, or the root."""
    upper_levels = levels[:_BITSET_LEVELS]
    lower_levels = levels[_BITSET_LEVELS:]
    bitsets = smaller = _pack_bitset(weights > 0)[None]
    for level in upper_levels:
        children = np.empty((2, len(level.parents), bitsets.shape[1]), np.uint64)
        smaller = split_bitsets.take(level.cuts, axis=0, out=children[0], mode="wrap")
        larger = bitsets.take(level.parents, axis=0, out=children[1], mode="wrap")
        smaller ^= (level.right_is_lighter.astype(np.uint64) - 1)[:, None]
        smaller &= larger
        larger ^= smaller
        bitsets = children.reshape(-1, bitsets.shape[1])

    rows, nodes = _drain_bitsets(bitsets if lower_levels else smaller)
    node_count = len(bitsets)
    for level in lower_levels:
        nodes = _route_to_children(level, node_count, codes, bins, rows, nodes)
        node_count = 2 * len(level.parents) + 1
    if lower_levels:
        smaller_indices = np.flatnonzero(nodes < len(lower_levels[-1].parents))
        rows = pick(rows, smaller_indices)
        nodes = pick(nodes, smaller_indices)
    return rows, nodes


def _drain_bitsets(bitsets: ndarray) -> tuple[ndarray, ndarray]:
    """Return the rows in disjoint `bitsets` and each row's bitset index. Overwrites `bitsets`."""
    ids = np.zeros(64 * bitsets.shape[1], np.min_scalar_type(len(bitsets) - 1))
    while len(bitsets) > 1:
        half = math.ceil(len(bitsets) / 2)
        bitsets, upper = bitsets[:half], bitsets[half:]
        ids += _unpack_bitset(np.bitwise_or.reduce(upper)).view(
            np.uint8
        ) * ids.dtype.type(half)
        bitsets[: len(upper)] |= upper
    rows = np.flatnonzero(_unpack_bitset(bitsets[0]))
    return rows, pick(ids, rows)


def _route_to_children(
    level: TreeLevel,
    node_count: int,
    codes: ndarray,
    bins: int,
    rows: ndarray,
    nodes: ndarray,
) -> ndarray:
    """Return each row's child node below `level`. Rows in leaves get the last child's id plus 1."""
    split_count, (features, split_bins) = len(level.parents), np.divmod(
        level.cuts, bins
    )
    is_larger = (np.arange(bins) > split_bins[:, None]) != level.right_is_lighter[
        :, None
    ]
    child_by_bin = np.full(
        (node_count, bins), 2 * split_count, np.min_scalar_type(2 * split_count)
    )
    child_by_bin[level.parents] = (
        np.arange(split_count)[:, None] + split_count * is_larger
    )
    feature_offsets = np.zeros(node_count, np.intp)
    feature_offsets[level.parents] = features * codes.shape[1]

    cells = nodes.astype(np.intp)
    code_indices = pick(feature_offsets, cells)
    code_indices += rows
    cells *= bins
    cells += pick(codes, code_indices)
    return pick(child_by_bin, cells)


def pick(values: ndarray, indices: ndarray) -> ndarray:
    """Gather `values` at `indices` known to be valid. Skipping bounds checks halves the time."""
    return values.take(indices, mode="wrap")


def paired_codes(codes: ndarray, bins: int) -> ndarray:
    """Encode each pair of adjacent features as `first_bin * bins + second_bin`."""
    return codes[:-1:2].astype(np.min_scalar_type(bins**2 - 1)) * bins + codes[1::2]


def accumulate_histogram(
    histogram: ndarray,
    codes: ndarray,
    pairs: ndarray,
    rows: ndarray,
    nodes: ndarray,
    values: ndarray,
) -> None:
    """Add the `values` of `rows` in place to a histogram of shape (features, nodes, bins).

    When nodes hold many rows, one pass builds a joint histogram of two features, whose marginals
    are the per-feature histograms.
    """
    _, node_count, bins = histogram.shape
    pairs = (
        pairs
        if len(rows) >= _ROWS_PER_PAIRED_CELL * node_count * bins**2
        else pairs[:0]
    )
    for i, indices in enumerate(_cell_indices(pairs, rows, nodes, node_count, bins**2)):
        joint = np.zeros((node_count, bins, bins), complex)
        np.add.at(joint.reshape(-1), indices, values)
        histogram[2 * i] += joint.sum(axis=2)
        histogram[2 * i + 1] += joint.sum(axis=1)
    start = 2 * len(pairs)
    for i, indices in enumerate(
        _cell_indices(codes[start:], rows, nodes, node_count, bins), start
    ):
        np.add.at(histogram[i].reshape(-1), indices, values)


def _cell_indices(
    codes: ndarray, rows: ndarray, nodes: ndarray, node_count: int, width: int
) -> Iterator[ndarray]:
    """Yield flat cell indices of `rows` for each column of `codes`, with `width` cells per node."""
    node_offsets = nodes.astype(np.min_scalar_type(node_count * width)) * width
    return ((node_offsets + pick(column, rows)).astype(np.intp) for column in codes)


def find_best_splits(histogram: ndarray) -> TreeLevel:
    """Find the split that most reduces each node's squared error, if any. Ties go to the first."""
    left = histogram.transpose(1, 0, 2).cumsum(axis=2).reshape(histogram.shape[1], -1)
    totals = left[:, -1:]
    gain = np.square(left.imag - left.real * (totals.imag / np.maximum(totals.real, 1)))
    weight_product = left.real * (totals.real - left.real)
    gain *= weight_product > 0
    gain /= np.maximum(weight_product, 1, out=weight_product)
    parents = np.flatnonzero(gain.max(axis=1) > 0)
    splits = gain.argmax(axis=1)[parents]
    left = left[parents, splits]
    right = totals[parents, 0] - left
    right_is_smaller = right.real < left.real
    return TreeLevel(
        totals[:, 0].copy(),
        parents,
        splits,
        right_is_smaller,
        np.where(right_is_smaller, right, left),
    )
