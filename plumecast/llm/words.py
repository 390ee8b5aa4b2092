"""Conversion of texts to arrays of lowercase code points and word hashes."""

import sys
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plumecast.llm.arrays import lengths_to_offsets, span_hashes

SPACE = ord(" ")

# Vectorized predicate that marks the characters allowed in a word.
Alphabet = Callable[[np.ndarray], np.ndarray]


def non_blank(characters: np.ndarray) -> np.ndarray:
    return ~np.strings.isspace(characters)


class Words(NamedTuple):
    """The words of a batch of texts. Text `i` spans the slice `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@cache
def _case_folding_table(alphabet: Alphabet) -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = table.view("U1")
    is_word_char = alphabet(characters)
    for code_point in np.flatnonzero(np.strings.istitle(characters)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return np.where(is_word_char, table, np.uint32(SPACE))


def normalize_code_points(
    texts: pa.Array, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, replacing every character outside `alphabet` with a space.

    Spaces also separate and surround the texts; the second array holds their positions. Nulls are
    treated as empty.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    decoded = [(text or b"").decode(errors="replace") for text in encoded]
    code_points = np.frombuffer(" ".join(["", *decoded, ""]).encode("utf-32-le"), "<u4")
    return _case_folding_table(alphabet).take(code_points), lengths_to_offsets(
        [len(text) + 1 for text in decoded]
    )


def split_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Split each text into runs of `alphabet`, with code point positions relative to that text."""
    code_points, separators = normalize_code_points(texts, alphabet)
    in_word = code_points != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.searchsorted(starts, separators)
    text_starts = np.repeat(separators[:-1] + 1, np.diff(offsets))
    return Words(
        span_hashes(code_points, starts, ends),
        starts - text_starts,
        ends - starts,
        offsets,
    )
