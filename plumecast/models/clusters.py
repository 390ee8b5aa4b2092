"""K-means clustering of stations by their daily AQI profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plumecast.operators.features import with_local_calendar
from plumecast.storage import materialize

_HOURS = range(24)
MAX_ITERATIONS = 1000
_MAX_ATTEMPTS = 10


def daily_profiles(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute mean AQI per local hour for stations that have readings in all 24 hours."""
    means = [
        F.avg(F.when(F.col("hour_of_day") == hour, F.col("aqi"))) for hour in _HOURS
    ]
    return (
        with_local_calendar(readings, stations.select("station_id", "utc_offset_s"))
        .groupBy("station_id")
        .agg(F.array(*means).alias("profile"))
        .filter(F.forall("profile", lambda mean: mean.isNotNull()))
    )


def _compute_centroids(labelled: DataFrame) -> list[Row]:
    """Return each label with its centroid, sorted by the cluster's minimum station id."""
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias(
        "centre"
    )
    rows = (
        labelled.groupBy("label")
        .agg(F.min("station_id").alias("least"), centroid)
        .collect()
    )
    return sorted(rows, key=lambda cluster: cluster.least)


def _fit_k_means(profiles: DataFrame, k: int, seed: int) -> tuple[DataFrame, list[Row]]:
    """Assign profiles to exactly `k` clusters, iterating until no centroid moves."""
    if k < 2:
        labelled = profiles.withColumn("label", F.lit(0))
        return labelled, _compute_centroids(labelled)
    points = profiles.withColumn("features", array_to_vector("profile"))
    # MLlib can leave a cluster empty, so retry with a different initialization.
    for attempt in range(_MAX_ATTEMPTS):
        k_means = KMeans(
            k=k,
            predictionCol="label",
            seed=seed + attempt,
            initSteps=2 + attempt,
            tol=0.0,
            maxIter=MAX_ITERATIONS,
        )
        model = k_means.fit(points)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means has not converged in {MAX_ITERATIONS} iterations"
            )
        labelled = model.transform(points)
        centroids = _compute_centroids(labelled)
        if len(centroids) == k:
            return labelled, centroids
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )


def cluster_profiles(
    profiles: DataFrame, max_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Add `cluster_id` and the Euclidean `distance` to the cluster's centroid.

    The cluster count is capped at the number of distinct profiles. Ids are ordered by each
    cluster's minimum station id, so the numbering does not depend on k-means initialization.
    """
    profiles = materialize(profiles)
    k = profiles.select("profile").distinct().limit(max_clusters).count()
    labelled, centroids = _fit_k_means(profiles, k, seed)
    labels = F.lit([cluster.label for cluster in centroids]).cast("array<int>")
    means = F.lit([cluster.centre for cluster in centroids]).cast(
        "array<array<double>>"
    )
    cluster_id = F.array_position(labels, F.col("label")) - 1
    diffs = F.zip_with(
        "profile", F.get(means, cluster_id.cast("int")), lambda x, mean: x - mean
    )
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    return labelled.select(
        "station_id",
        "profile",
        cluster_id.alias("cluster_id"),
        distance.alias("distance"),
    )
