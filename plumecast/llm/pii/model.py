"""Gradient-boosted span classifier, trained with MLlib and compiled to a single SQL expression."""

from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumecast.llm.corpus import DOC_KEY_COLUMNS, doc_key_columns, materialize
from plumecast.llm.pii.candidates import FEATURES, find_candidate_spans

MAX_TRAINING_CANDIDATES = 100_000
NUM_TREES = 16
MAX_DEPTH = 5
# Beta of the F-beta score used for threshold tuning: the weight of recall relative to precision.
RECALL_WEIGHT = 2.0

_LEARNING_RATE = 0.3
_THRESHOLD_STEPS = 20


@dataclass(frozen=True)
class SpanModel:
    """The ensemble's margin as SQL, with calibration parameters and per-kind decision thresholds.

    A kind without a threshold is never accepted, so the default model adds nothing to base spans.
    """

    margin_sql: str = "0D"
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def probability(self) -> Column:
        """Return the calibrated probability that a row from `find_candidate_spans` is PII."""
        return 1 / (1 + F.exp(-(self.slope * F.expr(self.margin_sql) + self.intercept)))

    def accepts(self, kind: Column, probability: Column) -> Column:
        cases = (
            F.when(kind == name, threshold)
            for name, threshold in self.thresholds.items()
        )
        return probability >= F.coalesce(*cases, F.lit(float("inf")))


def fit_model(
    labelled: DataFrame, max_candidates: int = MAX_TRAINING_CANDIDATES, seed: int = 0
) -> SpanModel:
    """Train a model on `doc_id`, `text` and ground-truth `spans` (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches a ground-truth span. Up to `max_candidates` are
    sampled by hash. The trees are trained on 75% of the documents, and the rest are held out for
    Platt scaling and threshold tuning. Null spans are treated as empty, and duplicate rows count
    once. Unless both splits contain positives and negatives, the model accepts nothing.
    """
    join_keys = [*DOC_KEY_COLUMNS, "kind", "start", "end"]
    ground_truth = (
        labelled.select(*doc_key_columns(), F.inline("spans"))
        .select(*join_keys)
        .distinct()
    )
    candidates = (
        find_candidate_spans(labelled)
        .filter("kind IS NOT NULL")
        .join(ground_truth.withColumn("label", F.lit(1.0)), join_keys, "left")
        .fillna({"label": 0.0})
        .withColumn(
            "held_out", F.pmod(F.xxhash64(F.lit(seed), *DOC_KEY_COLUMNS), F.lit(4)) == 0
        )
    )
    sample = materialize(
        candidates.orderBy(F.xxhash64(*join_keys), *FEATURES).limit(max_candidates)
    )
    sample = sample.coalesce(1)
    if sample.select("held_out", "label").distinct().count() < 4:
        return SpanModel()

    gbt = GBTClassifier(
        maxIter=NUM_TREES, maxDepth=MAX_DEPTH, stepSize=_LEARNING_RATE, seed=seed
    )
    margin_sql = _margin_sql(
        gbt.fit(_assemble_features(sample.filter("NOT held_out"), FEATURES))
    )
    held_out = materialize(
        sample.filter("held_out").withColumn("margin", F.expr(margin_sql))
    )
    calibrator = LogisticRegression(regParam=1e-3, maxIter=20).fit(
        _assemble_features(held_out, ("margin",))
    )
    slope = float(calibrator.coefficients[0])
    intercept = calibrator.intercept
    probability = SpanModel("margin", slope, intercept).probability()
    thresholds = _tune_thresholds(
        held_out.coalesce(1).withColumn("probability", probability)
    )
    return SpanModel(margin_sql, slope, intercept, thresholds)


def _assemble_features(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def _margin_sql(model: GBTClassificationModel) -> str:
    roots = (tree._java_obj.rootNode() for tree in model.trees)
    return " + ".join(map(_node_sql, roots, model.treeWeights))


def _node_sql(node: JavaObject, weight: float) -> str:
    if node.numDescendants() == 0:
        return f"{weight * node.prediction()!r}D"
    split = node.split()
    left = _node_sql(node.leftChild(), weight)
    right = _node_sql(node.rightChild(), weight)
    return f"if({FEATURES[split.featureIndex()]} <= {split.threshold()!r}D, {left}, {right})"


def _tune_thresholds(scored: DataFrame) -> dict[str, float]:
    """Return the threshold that maximizes F-beta for each kind with a true positive.

    Ties go to the threshold closest to 0.5.
    """
    steps = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1))).alias("step")
    threshold = F.col("step") / _THRESHOLD_STEPS
    prediction = (F.col("probability") >= threshold).cast("double")
    f_score = F.try_divide(
        F.sum(prediction * F.col("label")),
        F.sum(prediction + RECALL_WEIGHT**2 * F.col("label")),
    )
    metrics = (
        scored.select("*", steps).groupBy("kind", "step").agg(f_score.alias("f_score"))
    )
    best_threshold = F.max_by(
        threshold, F.struct("f_score", -F.abs(threshold - 0.5), -threshold)
    )
    return dict(
        sorted(
            metrics.filter("f_score > 0").groupBy("kind").agg(best_threshold).collect()
        )
    )
