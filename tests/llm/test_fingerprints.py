from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumecast.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_texts,
    estimate_similarity,
)
from tests.llm.corpora import (
    generate_text,
    uses_python_udf,
    make_corpus_df,
    with_conflicting_columns,
)

# Pairs of texts, represented as word count vectors.
PAIRS = [
    ([1], [3]),
    ([40, 1, 1, 0], [10, 1, 0, 5]),
    ([1] * 60 + [0] * 30, [0] * 30 + [1] * 60),
    ([1 + n % 7 for n in range(40)], [1 + n % 4 for n in range(40)]),
    ([2, 0], [0, 2]),
]
VOCABULARIES = 60


def test_sample_match_rate_estimates_weighted_jaccard(spark):
    rows = [
        (
            pair_id,
            str(vocab_id),
            str(side),
            "".join(f"w{vocab_id}x{n} " * c for n, c in enumerate(counts)),
        )
        for pair_id, pair in enumerate(PAIRS)
        for vocab_id in range(VOCABULARIES)
        for side, counts in enumerate(pair)
    ]
    keys = ["pair", "words", "side"]
    fingerprints_df = fingerprint_texts(
        make_corpus_df(spark, rows, *keys, "text"), keys
    )
    pairs_df = fingerprints_df.groupBy("pair", "words").agg(
        F.collect_list("fingerprint").alias("both")
    )
    results = pairs_df.select(
        "pair", estimate_similarity(F.col("both")[0], F.col("both")[1])
    ).collect()
    for pair_id, (left, right) in enumerate(PAIRS):
        expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        estimates = [value for row_pair_id, value in results if row_pair_id == pair_id]
        assert np.mean(estimates) == pytest.approx(expected, abs=0.025)
        binomial_std = np.sqrt(expected * (1 - expected) / NUM_SAMPLES)
        assert np.std(estimates) == pytest.approx(binomial_std, abs=0.02)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "b A a"),
        (3, "b A a"),
        (None, "a\ta B"),
        (3, "c"),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(
            spark,
            [*rows, (8, long_text), (9, f"{long_text} {generate_text(1, 100_000)}")],
        )
    )
    fingerprints_df = fingerprint_texts(docs_df, samples=16)
    assert fingerprints_df.columns == ["doc_id", "fingerprint"] and not uses_python_udf(
        fingerprints_df
    )
    groups = {}
    for doc_id, fingerprint in fingerprints_df.collect():
        groups.setdefault(fingerprint, []).append(doc_id)
    assert {len(fingerprint) for fingerprint in groups} == {64}
    expected = [[0, 1, 2], [3, None], [3], [8], [9]]
    assert Counter(map(frozenset, groups.values())) == Counter(map(frozenset, expected))
    assert sum(map(len, groups.values())) == 8
    assert fingerprint_texts(docs_df.limit(0), samples=2).collect() == []
