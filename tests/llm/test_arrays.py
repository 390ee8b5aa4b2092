import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plumecast.llm.arrays import (
    byte_view,
    slice_batches,
    span_hashes,
    align_batches_to_groups,
)
from plumecast.llm.words import split_words


def test_span_hashes_are_independent_of_offset():
    values = np.array([1, 2, 3, 9, 1, 2, 3, 2, 1], np.uint8)
    hashes = span_hashes(values, np.array([0, 4, 6, 0]), np.array([3, 7, 9, 2]))
    assert hashes[0] == hashes[1]
    assert len(set(hashes)) == 3


def test_byte_view_handles_sliced_array_with_nulls():
    data, offsets = byte_view(pa.array(["skipped", "é", None, "ab"]).slice(1))
    assert (data.tobytes(), offsets.tolist()) == ("éab".encode(), [0, 2, 2, 4])


def test_slice_batches_respects_size_limit_without_splitting_rows():
    batch = pa.record_batch({"text": ["aa", "bb", "c" * 9, None, "d"]})
    slices = [part["text"].to_pylist() for part in slice_batches([batch], "text", 4)]
    assert slices == [["aa", "bb"], ["c" * 9], [None, "d"]]


@given(st.lists(st.integers(-3, 3), min_size=1).map(sorted), st.integers(1, 5))
def test_align_batches_preserves_rows_without_splitting_groups(keys, batch_size):
    batches = [
        pa.record_batch({"key": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    parts = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(parts, []) == keys
    assert sum(len(set(part)) for part in parts) == len(set(keys))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAéÉж7 \n.—😀"), min_size=1))
def test_split_words_matches_regex_tokenization(texts):
    words = split_words(pa.array(texts, pa.string()), np.strings.isalnum)
    expected = [list(re.finditer(r"\w+", text or "")) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert words.starts.tolist() == [match.start() for match in sum(expected, [])]
    tokens = [match[0].lower() for match in sum(expected, [])]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )
