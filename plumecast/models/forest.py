"""One random forest per horizon, trained on the pooled rows of all stations and served by MLlib."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy import ndarray
from pyspark import Broadcast, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.functions.numeric import all_not_null
from plumecast.models import growing
from plumecast.models.histograms import pick
from plumecast.models.tree_files import Tree, to_mllib_forest, extract_trees
from plumecast.schema import HORIZONS, MODEL_INPUTS, PREDICTIONS, TARGETS
from plumecast.session import ship_package
from plumecast.storage import releasing_pins

Result = TypeVar("Result")

# Every partition shuffles a histogram for each split, regardless of its row count. Partitions are
# therefore large and read block by block, with work parallelized across groups of trees.
PARTITION_ROWS = 5_000_000
_MIN_PARTITIONS = 2
# At or above this row count, even deep nodes have dense histograms, and those of a whole forest
# would take more disk than the rows. The trees are then trained in sequential batches.
BATCHING_ROWS = 500_000
_BATCH_TREES = 25


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Every feature is considered at every split."""

    trees: int = 100
    max_depth: int = 10
    seed: int = 42
    max_bins: int = 32


DEFAULT_FOREST = ForestSettings()


def for_each_horizon(
    spark: SparkSession,
    func: Callable[[int], Result],
    horizons: Iterable[int] = tuple(HORIZONS),
) -> dict[int, Result]:
    """Run `func` for each horizon concurrently, overlapping Spark jobs to reduce idle time."""
    with ThreadPoolExecutor(len(HORIZONS)) as pool:
        futures = {
            horizon: pool.submit(inheritable_thread_target(spark)(func), horizon)
            for horizon in horizons
        }
    return {horizon: future.result() for horizon, future in futures.items()}


def _predict_tree(tree: Tree, inputs: ndarray) -> ndarray:
    """Return the predictions of `tree` for `inputs` of shape (features, rows)."""
    rows = np.arange(inputs.shape[1])
    node_ids = np.arange(len(tree.column))
    children = np.where(tree.column < 0, node_ids, [tree.right, tree.left]).T.ravel()
    feature_offsets = tree.column.astype(np.intp) * len(rows)
    nodes = np.zeros_like(rows)
    while (offsets := pick(feature_offsets, nodes)).max(initial=-1) >= 0:
        goes_left = pick(inputs, offsets + rows) <= pick(tree.threshold, nodes)
        nodes = pick(children, 2 * nodes + goes_left)
    return pick(tree.value, nodes)


def _predict_forest(trees: Broadcast, inputs: list[str]) -> Column:
    @F.arrow_udf("double")
    def forest_mean(*columns: pa.Array) -> pa.Array:
        values = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        return pa.array(
            sum(_predict_tree(tree, values) for tree in trees.value) / len(trees.value)
        )

    return F.when(
        all_not_null(inputs), forest_mean(*(F.col(n).cast("double") for n in inputs))
    )


@dataclass(frozen=True)
class ForecastModels:
    """Fitted pipelines (feature assembler and forest), keyed by horizon. May be empty.

    `versions` is populated for models that were loaded from a registry.
    """

    pipelines: dict[int, PipelineModel] = field(default_factory=dict)
    versions: dict[int, int] = field(default_factory=dict)

    def inputs(self, horizon: int) -> list[str]:
        return self.pipelines[horizon].stages[0].getInputCols()

    def only(self, horizon: int) -> "ForecastModels":
        return ForecastModels(
            {h: model for h, model in self.pipelines.items() if h == horizon}
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add unrounded `pred_day1` to `pred_day3`; null if the model or any input is missing."""
        assembled_inputs = None
        for horizon, pipeline in self.pipelines.items():
            (assembler, forest), inputs = pipeline.stages, self.inputs(horizon)
            if inputs != assembled_inputs:
                df = assembler.transform(df.drop("_inputs"))
                assembled_inputs = inputs
            prediction = F.when(all_not_null(inputs), F.col("_prediction"))
            df = forest.transform(df).withColumn(PREDICTIONS[horizon], prediction)
            df = df.drop("_prediction")
        missing = [
            name
            for horizon, name in PREDICTIONS.items()
            if horizon not in self.pipelines
        ]
        return df.drop("_inputs").withColumns(
            dict.fromkeys(missing, F.lit(None).cast("double"))
        )

    def predict_in_bulk(self, df: DataFrame) -> DataFrame:
        """Compute the same values as `predict`, for data large enough to amortize tree extraction.

        MLlib evaluates all trees for each row, and the forest does not fit in the CPU cache. This
        method evaluates one tree at a time over a batch of rows.
        """
        spark = df.sparkSession
        ship_package(spark)
        forests = {
            horizon: pipeline.stages[1] for horizon, pipeline in self.pipelines.items()
        }
        extracted = for_each_horizon(
            spark, lambda h: extract_trees(spark, forests[h]), forests
        )
        predictions = dict.fromkeys(PREDICTIONS.values(), F.lit(None).cast("double"))
        for horizon, trees in extracted.items():
            trees_bc = spark.sparkContext.broadcast(trees)
            predictions[PREDICTIONS[horizon]] = _predict_forest(
                trees_bc, self.inputs(horizon)
            )
        return df.withColumns(predictions)


def partition_count(row_count: int) -> int:
    return max(_MIN_PARTITIONS, math.ceil(row_count / PARTITION_ROWS))


def fit_models(
    train: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> ForecastModels:
    """Fit the three forests on all rows of `train`, or return no models if it is empty.

    Results are deterministic for a seed, regardless of partitioning or row order. `train` is
    scanned four times.
    """
    spark = train.sparkSession
    row_count = train.count()
    if row_count == 0:
        return ForecastModels()

    encoding = growing.Coding.of(train, row_count, settings.max_bins)
    batch_count = (
        math.ceil(settings.trees / _BATCH_TREES) if row_count >= BATCHING_ROWS else 1
    )
    levels = {}
    with releasing_pins():
        blocks = growing.binned_blocks(train, encoding, partition_count(row_count))
        for batch_index in range(batch_count):
            tree_ids = range(batch_index, settings.trees, batch_count)
            levels |= growing.grow_levels(
                blocks, tree_ids, settings.max_depth, settings.max_bins, settings.seed
            )
    assembler = VectorAssembler(
        inputCols=MODEL_INPUTS, outputCol="_inputs", handleInvalid="keep"
    )

    def build_pipeline(horizon: int) -> PipelineModel:
        trees = [
            growing.finished_tree(
                levels[tree_id, horizon], encoding, horizon, settings.max_depth
            )
            for tree_id in range(settings.trees)
        ]
        forest = to_mllib_forest(
            spark,
            trees,
            len(MODEL_INPUTS),
            featuresCol="_inputs",
            labelCol=TARGETS[horizon],
            predictionCol="_prediction",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            seed=settings.seed,
            featureSubsetStrategy="all",
            impurity="variance",
        )
        return PipelineModel([assembler.copy(), forest])

    return ForecastModels(for_each_horizon(spark, build_pipeline))
