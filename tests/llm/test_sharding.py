from collections import Counter
from math import comb

import numpy as np
import pytest

from plumecast.llm.sharding import (
    CommunicationMatrix,
    assign_partitions,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import make_corpus_df, with_conflicting_columns


def assert_exact_shards(rows, num_shards):
    expected = {(i % num_shards, i // num_shards) for i in range(len(rows))}
    assert {(row.shard, row.slot) for row in rows} == expected


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    group_sizes = np.array([4, 3, 2])
    observed = Counter(
        tuple(sample_multivariate_hypergeometric(rng, group_sizes, 4))
        for _ in range(8000)
    )
    for (a, b, c), count in observed.items():
        probability = comb(4, a) * comb(3, b) * comb(2, c) / comb(9, 4)
        assert count / 8000 == pytest.approx(probability, abs=0.015)


def test_communication_matrix_preserves_marginals_above_one_billion_rows():
    partition_sizes = np.array([7, 0, 1, 12, 10]) * 10**10
    cell_sizes = np.full(6, 5 * 10**10)
    matrix = np.array(
        [CommunicationMatrix(partition_sizes, cell_sizes, 3).row(n) for n in range(5)]
    )
    assert (matrix.sum(axis=1) == partition_sizes).all() and (
        matrix.sum(axis=0) == cell_sizes
    ).all()
    assert matrix == pytest.approx(
        np.outer(partition_sizes, cell_sizes / cell_sizes.sum()), rel=1e-3
    )


@pytest.mark.parametrize("count, shards", [(0, 8), (3, 8), (1003, 8), (200, 1)])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, count, shards):
    rows = shuffle_into_shards(spark.range(count).toDF("doc_id"), shards).collect()
    assert sorted(row.doc_id for row in rows) == list(range(count))
    assert_exact_shards(rows, shards)


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    ids_df = spark.range(8000).toDF("doc_id")
    baseline, repartitioned, reseeded = (
        np.array(sorted(shuffle_into_shards(df, 8, seed).collect()))
        for df, seed in ((ids_df, 0), (ids_df.repartition(3), 0), (ids_df, 1))
    )
    assert (baseline == repartitioned).all()
    assert (baseline[:, 1] == reseeded[:, 1]).mean() == pytest.approx(1 / 8, abs=0.02)
    counts = np.histogramdd(baseline, bins=(4, 8, 4))[0]
    assert 60 < ((counts - counts.mean()) ** 2 / counts.mean()).sum() < 140


def test_duplicate_rows_are_shuffled_independently(spark):
    duplicated_df = spark.range(8000).selectExpr("id DIV 2 AS doc_id")
    assignments = np.array(sorted(shuffle_into_shards(duplicated_df, 8).collect()))
    distances = np.abs(assignments[::2] - assignments[1::2])
    assert (distances[:, 1] == 0).mean() == pytest.approx(1 / 8, abs=0.02)
    assert distances[:, 2].mean() == pytest.approx(1000 / 3, rel=0.05)


def test_skewed_ids_are_balanced_regardless_of_input_partitioning(spark):
    input_rows = [(7, "copy")] * 1200 + [
        (key, str(n)) for n in range(1200) for key in (n, None)
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, input_rows))
    baseline, repartitioned = (
        shuffle_into_shards(df, 8).select("doc_id", "text", "shard", "slot").collect()
        for df in (docs_df, docs_df.repartition(3))
    )
    _, partition_sizes = assign_partitions(docs_df, 60, 0, "doc_id")
    assert partition_sizes.max() < 2 * partition_sizes.mean()
    assert set(baseline) == set(repartitioned)
    assert Counter(row[:2] for row in baseline) == Counter(input_rows)
    assert_exact_shards(baseline, 8)


def test_edge_case_rows_get_unique_slots_and_preserve_columns(spark):
    input_rows = [(1, "a")] * 5 + [
        (1, "b"),
        (None, None),
        (None, ""),
        (2, "long " * 400_000),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, input_rows)).selectExpr(
        "*", "'old' AS SLOT"
    )
    shuffled_df = shuffle_into_shards(docs_df, 4)
    rows = shuffled_df.collect()
    assert shuffled_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert {(row.cell, row["a.b"]) for row in rows} == {("cell", "a.b")}
    assert_exact_shards(rows, 4)


def test_write_shards_round_trip(spark, tmp_path):
    write_shards(spark.range(50).toDF("doc_id"), str(tmp_path / "out"), 3)
    assert_exact_shards(spark.read.parquet(str(tmp_path / "out")).collect(), 3)
