import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumecast.llm.arrays import lengths_to_offsets
from plumecast.llm.repeats import select_deduplicated_text, remove_repeats
from plumecast.llm.suffix_buckets import bucket_pointers, split_by_anchor
from tests.llm.corpora import (
    replace_words,
    generate_text,
    make_corpus_df,
    with_conflicting_columns,
)

small_alphabet_bytes = st.text("\0ab", max_size=90).map(str.encode)


def brute_force(rows, window):
    """Remove repeated substrings and return (byte length, removed spans, kept bytes) by doc ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"\1+", removed_mask)],
            kept_bytes,
        )
    return results


def collect_results(df):
    return {row.doc_id: (row.n_bytes, row.spans, row.kept) for row in df.collect()}


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 40))
def test_bucket_pointers_match_suffix_sort_order(data, depth):
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth).tolist()
    suffixes = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    pairs = sorted(set(zip(suffixes, pointers)))
    assert len(pairs) == len(set(suffixes))
    assert [pointer for _, pointer in pairs] == sorted(
        {pointer for _, pointer in pairs}
    )


@settings(deadline=None)
@given(
    st.lists(small_alphabet_bytes, min_size=1, max_size=5),
    st.integers(1, 9),
    st.integers(1, 12),
)
def test_split_by_anchor_covers_each_window_once_with_consistent_anchors(
    texts, ngram_size, extra_bytes
):
    window = ngram_size + extra_bytes
    data = np.frombuffer(b"".join(texts), np.uint8)
    positions, anchors = [], {}
    pieces = split_by_anchor(
        data, lengths_to_offsets([*map(len, texts)]), window, ngram_size
    )
    for row, start, count, anchor, may_repeat in zip(*pieces):
        assert (
            may_repeat
            or len({texts[row][start + n :][:window] for n in range(count)}) == count
        )
        for offset in range(start, start + count):
            positions.append((row, offset))
            assert (
                anchors.setdefault(texts[row][offset : offset + window], anchor)
                == anchor
            )
    counts = (len(text) - window + 1 for text in texts)
    assert positions == [
        (row, offset) for row, count in enumerate(counts) for offset in range(count)
    ]


@pytest.mark.parametrize("bucket_pieces", [4096, 2])
def test_remove_repeats_matches_brute_force_across_bucket_sizes(spark, bucket_pieces):
    base = generate_text("base", 300)
    passage = generate_text("passage", 60)
    texts = [
        base,
        base,
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "é" * 5000,
        "abc" * 40_000,
    ]
    texts += [
        f"{generate_text(n, 5)} "
        + f"{generate_text(-n, 1)} " * (12 + n)
        + generate_text(n, 3)
        for n in range(12)
    ]
    texts += [replace_words(base, n, n % 9) for n in range(30)]
    texts += [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 20)}" for n in range(40)
    ]
    texts += [
        passage.encode()[n : n + 98 + n].decode(errors="ignore") for n in range(5)
    ]
    texts += [
        generate_text("split", 20)[:70],
        generate_text("split", 20)[70:140],
        generate_text("split", 20),
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    docs_df = with_conflicting_columns(make_corpus_df(spark, zip(ids, texts)))
    result_df = remove_repeats(docs_df, bucket_pieces=bucket_pieces)
    assert collect_results(result_df) == brute_force(zip(ids, texts), 100)


def test_removes_short_repeats_in_binary_alphabet(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(60)]
    result_df = remove_repeats(
        make_corpus_df(spark, rows), min_bytes=14, bucket_pieces=5
    )
    assert collect_results(result_df) == brute_force(rows, 14)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "abcdé!"), (7, "abcdè"), (7, "abcdè"), (8, "wxyz1"), (8, "wxyz2")]
    results = (
        select_deduplicated_text(
            remove_repeats(make_corpus_df(spark, rows), min_bytes=4)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert results[:3] == [(None, "�!"), (7, "abcdè"), (7, "abcdè")]
    assert sorted(len(row.text) for row in results[3:]) == [1, 5]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_corpus_df(spark, [])).collect() == []
