"""Distributed connected components for corpus-scale graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.llm.corpus import materialize


def empty_labels(spark: SparkSession) -> DataFrame:
    """Return an empty (`node`, `label`) table. A missing node's label defaults to its own ID."""
    return spark.range(0).selectExpr("id AS node", "id AS label").limit(0)


def with_label(
    df: DataFrame, labels: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Look up the component label for `node_col` and store it in `output_col`."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("label").alias("_label")
    )
    joined = df.join(lookup, node_col, "left").withColumn(
        output_col, F.coalesce("_label", node_col)
    )
    return joined.drop("_label")


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components labelled `left` and `right` in each edge and return the new labels.

    A label is the lowest node ID in its component. Each root is linked to its lowest neighbour,
    then paths are compressed by pointer jumping. Both steps take a logarithmic number of passes.
    """
    edges = edges.select("left", "right").filter("left != right")
    while not edges.isEmpty():
        groups = edges.groupBy(F.greatest("left", "right").alias("node"))
        roots = _find_roots(
            materialize(groups.agg(F.min(F.least("left", "right")).alias("label")))
        )
        labels = materialize(
            roots.unionByName(with_label(labels, roots, "label", "label"))
        )
        edges = with_label(
            with_label(edges, roots, "left", "left"), roots, "right", "right"
        )
        edges = materialize(edges.filter("left != right").distinct())
    return labels


def _find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root with two pointer jumps per pass, until the second changes nothing."""
    while True:
        first_jump = with_label(parents, parents, "label", "once")
        second_jump = materialize(with_label(first_jump, parents, "once", "twice"))
        parents = second_jump.select("node", F.col("twice").alias("label"))
        if second_jump.filter("once != twice").isEmpty():
            return parents
