import re
from collections import Counter

import numpy as np
import pytest

from plumecast.llm.decontamination import Decontaminator
from plumecast.llm.simhash import HammingIndex, compute_simhashes
from tests.llm.corpora import (
    replace_words,
    generate_text,
    make_corpus_df,
    with_conflicting_columns,
)


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def weight_shingles(shingles):
    return Counter(
        {key: count * len("".join(key)) for key, count in Counter(shingles).items()}
    )


def best_similarity(text, item):
    shingles = get_shingles(text)
    window_size = len(get_shingles(item))
    item_weights = weight_shingles(get_shingles(item))
    if item_weights.keys().isdisjoint(shingles):
        return 0
    windows = (
        weight_shingles(shingles[i : i + window_size])
        for i in range(max(1, len(shingles) - window_size + 1))
    )
    return max(
        (window & item_weights).total() / (window | item_weights).total()
        for window in windows
    )


@pytest.mark.parametrize("radius", [0, 3, 10, 19])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 300, np.uint64)
    bit_flips = rng.random((300, 64)) < np.linspace(0, 0.4, 300)[:, None]
    queries = entries ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ entries) <= radius)
    assert np.array_equal(HammingIndex(entries, radius).search(queries)[:2], expected)


def test_simhash_is_weighted_majority_per_bit():
    features = np.array([0b0110, 0b0011, 0b1010] * 2, np.uint64)
    weights = np.array([1, 1, 1, 1, 1, 5])
    assert compute_simhashes(features, weights, np.array([0, 3, 6])).tolist() == [
        0b0010,
        0b1010,
    ]


@pytest.mark.parametrize("block_characters", [2**23, 1500])
def test_leaks_match_brute_force_across_block_sizes(spark, block_characters):
    items = [(n, generate_text(("item", n), 14 + 5 * n)) for n in range(10)]
    items.append((10, replace_words(items[9][1], 0, 1)))
    texts = [generate_text(("clean", n), 80) for n in range(10)]
    for n, item in items:
        texts += [
            f"{generate_text(n, 3 * n)} {replace_words(item, n, k)} {generate_text(-n, k)}"
            for k in (0, 1, 2, 6)
        ]
        texts += [
            item.upper().replace(" ", "!!\n"),
            item[len(item) // 9 :],
            item[: len(item) // 2],
        ]
    similarities = {
        (doc_id, item_id): best_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in items
    }
    decontaminator = Decontaminator(block_characters=block_characters)
    leaks_df = decontaminator.leaks(
        make_corpus_df(spark, enumerate(texts)),
        make_corpus_df(spark, items, "item_id", "text"),
    )
    assert {
        (row.doc_id, row.item_id): row.similarity for row in leaks_df.collect()
    } == {pair: value for pair, value in similarities.items() if value >= 0.8}


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 30)
    long_text = f"😀 {generate_text(1, 200_000)} {item}. {item}"
    item_halves = (item[:100], item[100:])
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "two words"),
        (None, "ba " * 20),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, long_text),
        (4, long_text),
        (None, "ba " * 3000),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*rows, *enumerate(item_halves, 5)])
    ).coalesce(1)
    benchmark_df = with_conflicting_columns(
        make_corpus_df(spark, items, "item_id", "text")
    )
    start = long_text.index(item)
    assert Decontaminator().leaks(docs_df, benchmark_df).orderBy(
        "doc_id"
    ).collect() == [
        (None, None, 1.0, 0, 0, 59),
        (4, 1, 1.0, 0, start, start + len(item)),
    ]
    clean_df = Decontaminator().drop(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 5, 6]
    assert Decontaminator().leaks(docs_df, benchmark_df.limit(0)).isEmpty()
    assert Decontaminator().leaks(docs_df.limit(0), benchmark_df).isEmpty()
