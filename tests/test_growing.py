"""Test pooled random forest training against a brute-force reference, using synthetic data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plumecast.models import histograms
from plumecast.models.forest import ForestSettings, fit_models, partition_count
from plumecast.schema import MODEL_INPUTS, PREDICTIONS, READING_KEY, TARGETS

SETTINGS = ForestSettings(trees=11, max_depth=4)
ROWS = 3_001


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(-3, 6, (len(MODEL_INPUTS), ROWS)) / 2
    labels = np.stack([x[0] + x[24], x[1] * x[2], x[:5].sum(0)]) + rng.normal(
        size=(3, ROWS)
    )
    columns = dict(zip([*MODEL_INPUTS, *TARGETS.values()], [*x, *labels], strict=True))
    return spark.createDataFrame(
        pd.DataFrame({"station_id": 1, "epoch_s": range(ROWS)} | columns)
    )


def collect_predictions(examples):
    predictions_df = fit_models(examples, SETTINGS).predict(examples)
    return (
        predictions_df.withColumn("hash", F.xxhash64(*READING_KEY))
        .toPandas()
        .sort_values("epoch_s")
    )


@pytest.fixture(scope="module")
def predicted(examples):
    return collect_predictions(examples)


def brute_force_tree_predictions(x, y, weight, depth):
    """Fit a tree by trying every split of every feature and return its in-sample predictions."""

    def squared_error(mask):
        return weight[mask] @ (y[mask] - np.average(y[mask], weights=weight[mask])) ** 2

    splits = (values <= threshold for values in x.T for threshold in np.unique(values))
    splits = (
        [left for left in splits if weight[left].any() and weight[~left].any()]
        if depth
        else []
    )
    predictions = np.full(len(y), np.average(y, weights=weight))
    if splits:
        left = min(splits, key=lambda left: squared_error(left) + squared_error(~left))
        for mask in (left, ~left):
            predictions[mask] = brute_force_tree_predictions(
                x[mask], y[mask], weight[mask], depth - 1
            )
    return predictions


def test_forests_match_brute_force_on_same_bootstrap_samples(predicted):
    x = predicted[MODEL_INPUTS].to_numpy()
    hashes = predicted.hash.to_numpy().view(np.uint64)
    weights = [
        histograms.bootstrap_weights(hashes, 42, tree) for tree in range(SETTINGS.trees)
    ]
    for horizon, target in TARGETS.items():
        y = predicted[target].to_numpy()
        tree_preds = [
            brute_force_tree_predictions(x, y, weight, SETTINGS.max_depth)
            for weight in weights
        ]
        np.testing.assert_allclose(
            predicted[PREDICTIONS[horizon]], np.mean(tree_preds, 0), atol=1e-6
        )


def test_bulk_predictions_match_mllib_exactly(examples):
    # A constant label produces single-leaf trees; a step function produces leaves at varying depths.
    step = F.when(F.col("co") > 0, F.col(TARGETS[2])).otherwise(0.0)
    labels = {TARGETS[1]: F.lit(7.0), TARGETS[2]: step}
    models = fit_models(examples.withColumns(labels), SETTINGS)
    on_thresholds_df = examples.withColumns(
        {name: F.col(name) + 0.25 for name in MODEL_INPUTS}
    )
    co_with_missing = F.get(
        F.array(F.lit(None), F.lit(float("nan")), "co"),
        (F.col("epoch_s") % 3).cast("int"),
    )
    df = examples.union(
        on_thresholds_df.withColumns({"station_id": F.lit(2), "co": co_with_missing})
    )
    for model_set in (models, models.only(3)):
        actual_df = (
            model_set.predict_in_bulk(df)
            .orderBy(*READING_KEY)
            .select(*PREDICTIONS.values())
        )
        expected_df = (
            model_set.predict(df).orderBy(*READING_KEY).select(*PREDICTIONS.values())
        )
        assert actual_df.collect() == expected_df.collect()


def test_large_input_uses_few_partitions_to_limit_histogram_shuffle():
    assert partition_count(20_000_000) <= 5


def test_bootstrap_weights_approximate_independent_poisson_samples():
    hashes = np.random.default_rng(1).integers(2**64, size=100_000, dtype=np.uint64)
    weights = np.stack(
        [histograms.bootstrap_weights(hashes, 42, tree) for tree in range(20)]
    )
    assert (weights.mean(), (weights == 0).mean()) == pytest.approx(
        (1, np.exp(-1)), abs=0.005
    )
    np.testing.assert_allclose(np.cov(weights), np.eye(20), atol=0.03)


def test_frequent_value_does_not_collapse_bins():
    bin_edges = histograms.compute_bin_edges(
        np.append(np.zeros(9_000), np.arange(1.0, 1_001)), 32
    )
    assert len(bin_edges) == 31 and bin_edges[0] == 0.5


def test_fit_rejects_null_features(examples):
    with pytest.raises(Exception, match="must not be null"):
        fit_models(
            examples.withColumn("co", F.when(F.col("epoch_s") > 0, 1.0)), SETTINGS
        )


@pytest.mark.parametrize(
    ("bins", "node_count", "passes"),
    [(32, 1, 13), (32, 4, 13), (16, 1, 13), (300, 256, 25)],
)
def test_large_nodes_accumulate_two_features_per_pass(
    monkeypatch, bins, node_count, passes
):
    rng = np.random.default_rng(2)
    codes = rng.integers(bins, size=(25, 20_000)).astype(np.min_scalar_type(bins - 1))
    rows = np.arange(0, 20_000, 2)
    nodes = rng.integers(node_count, size=10_000, dtype=np.uint8)
    values = rng.integers(1, 9, 10_000) * (1 + 1j * rng.integers(2**24, size=10_000))
    actual, expected = np.ones((2, 25, node_count, bins), complex)
    np.add.at(
        expected,
        (np.arange(25)[:, None], nodes, codes[:, rows]),
        np.tile(values, (25, 1)),
    )

    calls, original_pick = [], histograms.pick
    monkeypatch.setattr(
        histograms, "pick", lambda *args: calls.append(1) or original_pick(*args)
    )
    histograms.accumulate_histogram(
        actual, codes, histograms.paired_codes(codes, bins), rows, nodes, values
    )
    np.testing.assert_array_equal(actual, expected)
    assert len(calls) == passes
