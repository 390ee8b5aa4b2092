"""Test model training, storage and serving with forests small enough to train in a second."""

import dataclasses

import numpy as np
import pytest
from plumecast.models.forest import ForestSettings, partition_count
from plumecast.models.registry import ModelRegistry, HoldoutMetrics
from plumecast.operators.evaluation import persistence_scores
from plumecast.operators.forecasts import forecast_cards
from plumecast.plans.serving import latest_feature_row
from plumecast.schema import (
    FEATURE_SCHEMA,
    HORIZONS,
)
from tests.builders import (
    hour,
    write_landing_file,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=8, max_depth=5)
POOR_SCORES = dict.fromkeys(HORIZONS, HoldoutMetrics(99.0, 90.0, -4.0))


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "registry"))


def tree_counts(models):
    return [pipeline.stages[-1].getNumTrees for pipeline in models.pipelines.values()]


def test_partition_count_scales_linearly_with_row_count():
    assert partition_count(10**9) == pytest.approx(
        100 * partition_count(10**7), rel=0.01
    )
