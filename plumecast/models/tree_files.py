"""Conversion between array-based trees and MLlib forests through MLlib's saved model format."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy import ndarray
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from plumecast.storage import Location, create_working_folder

# Predictions and feature importances need no sums of squares, so node variance is set to NaN.
_NODE_SQL = """named_struct(
    'id', int(id), 'prediction', value, 'impurity', double('NaN'),
    'impurityStats', array(weight, weight * value, double('NaN')), 'rawCount', bigint(weight),
    'gain', gain, 'leftChild', int(left), 'rightChild', int(right),
    'split', named_struct(
        'featureIndex', int(column),
        'leftCategoriesOrThreshold', if(column < 0, array(), array(threshold)),
        'numCategories', -1
    )
) AS nodeData"""
_NODE_FIELDS = (
    "nodeData.split.featureIndex",
    "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0)",
    "nodeData.leftChild",
    "nodeData.rightChild",
    "nodeData.prediction",
    "nodeData.impurityStats[0]",
)


class Tree(NamedTuple):
    """A decision tree stored as parallel node arrays, root first.

    Rows go `left` if feature `column` is at most `threshold`. Leaves are marked with -1.
    """

    column: ndarray
    threshold: ndarray
    left: ndarray
    right: ndarray
    value: ndarray
    weight: ndarray


def _node_table(tree_id: int, tree: Tree) -> pa.Table:
    scale = (
        tree.weight[tree.left]
        * tree.weight[tree.right]
        / np.maximum(tree.weight, 1) ** 2
    )
    gain = scale * (tree.value[tree.left] - tree.value[tree.right]) ** 2
    id_columns = {
        "treeID": np.full(len(gain), tree_id, np.int32),
        "id": np.arange(len(gain)),
    }
    return pa.table(
        {**id_columns, **tree._asdict(), "gain": np.where(tree.column < 0, -1, gain)}
    )


def to_mllib_forest(
    spark: SparkSession, trees: Sequence[Tree], feature_count: int, **params: object
) -> RandomForestRegressionModel:
    """Convert `trees` to an MLlib forest that predicts in the JVM and can be saved as usual."""

    def build_metadata(class_name: str, **fields: object) -> str:
        ids = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uuid.uuid4().hex,
        }
        common = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "numFeatures": feature_count,
        }
        return json.dumps(
            {**ids, **common, "paramMap": {}, "defaultParamMap": {}, **fields}
        )

    folder = create_working_folder(spark)
    nodes = pa.concat_tables(
        _node_table(*indexed_tree) for indexed_tree in enumerate(trees)
    )
    spark.createDataFrame(nodes).selectExpr("treeID", _NODE_SQL).write.parquet(
        f"{folder}/data"
    )
    cols = (
        F.col("id").cast("int"),
        F.lit(build_metadata("DecisionTreeRegressionModel")),
        F.lit(1.0),
    )
    trees_metadata = (
        spark.range(len(trees), numPartitions=1).select(*cols).toDF("_1", "_2", "_3")
    )
    trees_metadata.write.parquet(f"{folder}/treesMetadata")
    metadata = build_metadata(
        "RandomForestRegressionModel", paramMap=params, numTrees=len(trees)
    )
    Location(spark, f"{folder}/metadata/part-00000").create(metadata.encode())
    return RandomForestRegressionModel.load(folder)


def extract_trees(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> list[Tree]:
    """Collect the trees of a forest with numeric features. Tree count and depth bound the size."""
    folder = f"{create_working_folder(spark)}/forest"
    forest.save(folder)
    nodes = spark.read.parquet(f"{folder}/data").selectExpr(
        "treeID", "nodeData.id", *_NODE_FIELDS
    )
    nodes = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    fields = (np.split(field.to_numpy(), roots[1:]) for field in nodes.columns[2:])
    return [Tree(*arrays) for arrays in zip(*fields, strict=True)]
