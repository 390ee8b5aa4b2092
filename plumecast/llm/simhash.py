"""64-bit SimHash (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012)."""

import numpy as np

from plumecast.llm.arrays import segment_ids, concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 2**16


def compute_simhashes(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute a fingerprint for each non-empty feature segment by per-bit weighted majority vote."""
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64).view(np.int8)
    votes = np.add.reduceat(
        (2 * bits - 1) * weights.astype(np.int32)[:, None], offsets[:-1]
    )
    return np.packbits(votes > 0).view(np.uint64)


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T.astype(np.int32)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` without a full scan.

    If two fingerprints differ in at most `radius` bits, one of their four blocks differs in at most
    `radius // 4` bits. It is therefore enough to probe each block's table within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.int32)
        self._flips = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _blocks(fingerprints):
            sizes = np.bincount(block, minlength=_BLOCK_VALUES).astype(np.int32)
            self._tables.append(
                (sizes.cumsum(dtype=np.int32) - sizes, sizes, np.argsort(block))
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, entry indices and distances of all pairs within the radius."""
        pairs = []
        for block, (starts, sizes, order) in zip(_blocks(queries), self._tables):
            probes = (block[:, None] ^ self._flips).ravel()
            hits = np.flatnonzero(sizes.take(probes))
            hit_counts = sizes[probes[hits]]
            query_indices = hits[segment_ids(hit_counts)] // len(self._flips)
            entry_indices = order[concat_ranges(starts[probes[hits]], hit_counts)]
            is_match = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[entry_indices]
                )
                <= self._radius
            )
            pairs.append(
                query_indices[is_match] * len(self._fingerprints)
                + entry_indices[is_match]
            )
        query_indices, entry_indices = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._fingerprints)
        )
        return (
            query_indices,
            entry_indices,
            np.bitwise_count(
                queries[query_indices] ^ self._fingerprints[entry_indices]
            ),
        )
