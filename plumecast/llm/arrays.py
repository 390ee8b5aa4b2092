"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=6)
def _hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    return np.full(2**bits, GOLDEN_GAMMA).cumprod(), np.full(2**bits, inverse).cumprod()


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit hash of each `values[start:end]`, at a cost that does not depend on its length."""
    rising, falling = _hash_powers(len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * rising[: len(values)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * falling[starts] + GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of `range(start, start + length)`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive parts of these lengths, the number of its part."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in one array, and their offsets in it. A null is empty."""
    strings = pc.fill_null(strings.cast(pa.large_binary()), b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The parts of `data` between `offsets`, which count its elements, as binary values."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most `size` bytes in `column`, or with just one row."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by the integer `key`, so that none ends within a group."""
    held = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        if last_group or held and held[-1][key][0].as_py() != keys[-1]:
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)
