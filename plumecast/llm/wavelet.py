"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence as searchable bit-planes."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from plumecast.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
_ONE = np.uint64(1)


def _low_bit_mask(counts: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with the lowest `counts` bits set, for counts from 0 to 64."""
    return (_ONE << counts.astype(np.uint64)) - _ONE


class BitPlane:
    """A packed bit vector with a popcount per 512-bit block for rank and select queries."""

    def __init__(self, packed: bytes, length: int):
        self.packed = packed
        self.length = length
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        size = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(size, b"\0"), len(bits)
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def unpacked(self) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _low_bit_mask(
            np.clip(bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64)
        )
        counts = np.bitwise_count(self._blocks[blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before[blocks] + counts

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given zero-based `ranks`."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[blocks] if bit else ~self._blocks[blocks]
        ranks = ranks - block_ranks[blocks]
        counts = np.bitwise_count(words).astype(np.int16)
        precedes_target = counts.cumsum(axis=1) <= ranks[:, None]
        word_indices = precedes_target.sum(axis=1)
        ranks = ranks - (counts * precedes_target).sum(axis=1)
        word = words[np.arange(len(words)), word_indices]
        offsets = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            offsets += step * (
                np.bitwise_count(word & _low_bit_mask(offsets + step)) <= ranks
            )
        return blocks * _BLOCK_BITS + word_indices * 64 + offsets

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, which is stably partitioned with zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of token ids supporting access, count and select in one step per plane.

    The planes store each token's frequency rank, most significant bit first. Their number thus
    depends only on the tokens in use, and the upper planes are nearly all zeros and compress well.
    """

    def __init__(self, alphabet: np.ndarray, planes: Sequence[BitPlane]):
        self.alphabet = alphabet
        self.planes = planes

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code.take(tokens), []
        for shift in reversed(range(max(1, len(alphabet) - 1).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at `positions`."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = codes << 1 | bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token` in the range `[start, end)`."""
        return len(self._bottom_range(token, start, len(self) if end is None else end))

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `token` with the given zero-based `ranks`."""
        positions = self._bottom_range(token, 0, len(self)).start + ranks
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the whole sequence. Much faster than calling `access` on every position."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked()
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[: plane.zeros]
            parent_codes[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << shift)
            codes = parent_codes
        return self.alphabet.astype(np.int32).take(codes)

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the token's (plane, bit) pairs, or an empty list if it does not occur."""
        return [
            (plane, int(code) >> (len(self.planes) - 1 - level) & 1)
            for code in np.flatnonzero(self.alphabet == token)
            for level, plane in enumerate(self.planes)
        ]

    def _bottom_range(self, token: int, start: int, end: int) -> range:
        """Map a token's range to the leaf level, where its occurrences are contiguous, in order."""
        path = self._path(token)
        bounds = np.array([start, end if path else start])
        for plane, bit in path:
            bounds = plane.descend(bit, bounds)
        return range(*bounds)
