import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from plumecast.llm import tiles
from plumecast.llm.arrays import lengths_to_offsets
from plumecast.llm.bagminhash import (
    Bags,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from plumecast.llm.components import merge_components, empty_labels
from plumecast.llm.near_duplicates import NearDuplicateDetector
from tests.llm.corpora import (
    replace_words,
    generate_text,
    make_corpus_df,
    with_conflicting_columns,
)


def count_shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection / (left.total() + right.total() - intersection)


def brute_force_classes(rows):
    bags = {doc_id: count_shingles(text) for doc_id, text in rows}
    classes = {doc_id: {doc_id} for doc_id in bags}
    for a, b in combinations(bags, 2):
        if classes[a] is not classes[b] and similarity(bags[a], bags[b]) >= 0.8:
            classes.update(
                dict.fromkeys(classes[a] | classes[b], classes[a] | classes[b])
            )
    return {doc_id: min(members) for doc_id, members in classes.items()}


def as_bags(*counters):
    elements = np.array([key for counter in counters for key in counter], np.uint64)
    counts = np.array([count for counter in counters for count in counter.values()])
    return Bags(elements, counts, lengths_to_offsets([*map(len, counters)]))


@pytest.mark.parametrize(
    "left, right",
    [
        ({1: 1}, {1: 3}),
        ({1: 700, 2: 5}, {1: 1000, 3: 90}),
        (dict.fromkeys(range(300), 1), dict.fromkeys(range(100, 400), 1)),
        ({n: 1 + n % 7 for n in range(50)}, {n: 1 + n % 5 for n in range(50)}),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right):
    signatures = compute_signatures(as_bags(left, right), 4000)
    expected = similarity(Counter(left), Counter(right))
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.025)
    assert (compute_signatures(as_bags(right), 4000)[0] == signatures[1]).all()


def test_weighted_jaccard_counts_repeated_shingles():
    line = generate_text(1, 9) + "\n"
    left = [line * 9, "A b", None, generate_text(2, 50)]
    right = [line * 3, "a\tB ", " ", generate_text(2, 45)]
    actual = weighted_jaccard(
        build_shingle_bags(pa.array(left), 5), build_shingle_bags(pa.array(right), 5)
    )
    assert actual.tolist() == [
        similarity(count_shingles(a), count_shingles(b)) for a, b in zip(left, right)
    ]
    assert actual[0] < 0.4


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    labels_df = merge_components(
        empty_labels(spark), spark.createDataFrame(edges, ["left", "right"])
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )
    assert dict(labels_df.collect()) == expected


@pytest.mark.parametrize("tile_nodes", [256, 7])
def test_classes_match_brute_force_across_tile_sizes(spark, tile_nodes):
    base = generate_text("base", 250)
    passage = generate_text("passage", 80)
    chain = [generate_text("chain", 120)]
    for step in range(25):
        chain.append(replace_words(chain[-1], step, 2))
    texts = chain + [base] * 5 + [replace_words(base, n, n % 10) for n in range(120)]
    texts += [f"{passage} {generate_text(n, n % 40)}" for n in range(80)]
    texts += [
        replace_words(generate_text("base", 250 - 2 * n), -n, n % 4)
        for n in range(1, 30)
    ]
    texts += [
        generate_text("border", num_words)
        for num_words in (44, 54, 68, 69, 132, 133, 165, 166)
    ]
    texts += [generate_text(("clean", n), 3 + n) for n in range(40)]
    rows = list(zip(random.Random(1).sample(range(-999, 999), len(texts)), texts))
    classes_df = NearDuplicateDetector(tile_nodes=tile_nodes).classes(
        make_corpus_df(spark, rows)
    )
    assert dict(classes_df.collect()) == brute_force_classes(rows)


def test_avoids_all_pairs_comparison_for_similar_documents_below_threshold(
    spark, monkeypatch
):
    base = generate_text("base", 200)
    replication_factors = []
    original_grid_tiles = tiles.grid_tiles

    def spy_grid_tiles(members, *args):
        tiled_df = original_grid_tiles(members, *args)
        replication_factors.append(
            tiled_df.selectExpr("explode(tiles)").count() / members.count()
        )
        return tiled_df

    monkeypatch.setattr(tiles, "grid_tiles", spy_grid_tiles)
    rows = [(n, replace_words(base, n, 8 if n % 2 else 1)) for n in range(2000)]
    classes = dict(
        NearDuplicateDetector(tile_nodes=16)
        .classes(make_corpus_df(spark, rows))
        .collect()
    )
    assert {classes[n] for n in range(0, 2000, 2)} == {0} and len(
        set(classes.values())
    ) > 950
    assert max(replication_factors) < 4


def test_overlapping_hot_buckets_are_tiled_once_without_losing_pairs(spark):
    # Nodes below 100 form one class; the other five are singletons. Each bucket omits some of both.
    buckets = [[n for n in range(105) if (n + bucket) % 5] for bucket in range(40)]
    rows = [
        (bucket, node, len(nodes), False, False, node if node >= 100 else 0)
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]
    members_df = spark.createDataFrame(
        rows, ["bucket", "node", "members", "short", "aloof", "label"]
    )
    tiled_df = tiles.grid_tiles(members_df, tiles.plan_grids(members_df, 16), 16)
    assignments_pdf = tiled_df.selectExpr("node", "inline(tiles)").toPandas()
    pairs_pdf = assignments_pdf[assignments_pdf.is_probe].merge(
        assignments_pdf[assignments_pdf.is_target], on="tile"
    )
    expected_pairs = {
        (a, b) for nodes in buckets for a in nodes if a >= 100 for b in nodes
    }
    assert expected_pairs <= set(zip(pairs_pdf.node_x, pairs_pdf.node_y))
    assert len(assignments_pdf) < 2 * 105


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 150_000)
    rows = [
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, "one two"),
        (6, "one two"),
        (6, "three"),
    ]
    rows += [
        (None, "One  two"),
        (None, "alone"),
        (9, long_text),
        (8, replace_words(long_text, 0, 1000)),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    classes = Counter(map(tuple, NearDuplicateDetector().classes(docs_df).collect()))
    expected = [
        (3, 3),
        (4, 3),
        (5, 3),
        *[(6, 6)] * 3,
        (None, 6),
        (None, None),
        (9, 8),
        (8, 8),
    ]
    assert classes == Counter(expected)
    deduplicated_df = NearDuplicateDetector().drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 6, 6, None, 8]
    )


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().classes(make_corpus_df(spark, [])).collect() == []
