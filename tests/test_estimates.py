"""Test approximate aggregations and clustering against exact values and invariants."""

import numpy as np
import pytest

from plumecast.models.clusters import cluster_profiles
from plumecast.operators.summaries import (
    PERCENTILES,
    pm25_percentiles,
    reporting_coverage,
)
from plumecast.plans import analysis
from plumecast.plans.common import USABLE_READINGS_SQL, sql_instant
from plumecast.schema import STATION_SCHEMA
from tests.builders import make_df, collect_sorted
from tests.compare import assert_same_rows, run_sql

MONTH = f"date_trunc('month', {sql_instant()})::DATE AS month_start"

parametrize_exports = pytest.mark.parametrize(
    "export", ["medium_data", "awkward_data", "empty_data"]
)


def assert_close_in_rank(row, values):
    assert row.reading_count == len(values)
    for name, quantile in PERCENTILES.items():
        assert row[name] in values
        assert np.mean(values < row[name]) <= quantile + 0.005
        assert np.mean(values <= row[name]) >= quantile - 0.005


@parametrize_exports
def test_approx_percentiles_are_within_rank_tolerance(spark, request, export):
    data_dir = request.getfixturevalue(export)
    sql = f"""SELECT district, {MONTH}, list(pm2_5) AS pm2_5
              FROM ({USABLE_READINGS_SQL}) LEFT JOIN stations USING (station_id) GROUP BY ALL"""
    groups = {
        (g["district"], g["month_start"]): g for g in run_sql(sql, data_dir).to_pylist()
    }
    for row in analysis.pm25_quantiles_approx(spark, data_dir).collect():
        assert_close_in_rank(
            row, np.array(groups.pop((row.district, row.month_start))["pm2_5"])
        )
    assert not groups


@parametrize_exports
def test_coverage_is_within_five_percent(spark, request, export):
    data_dir = request.getfixturevalue(export)
    sql = f"""SELECT {MONTH}, count(*) AS stored_rows, count(DISTINCT station_id) AS station_count,
                     count(DISTINCT (station_id, floor(epoch_s / 3600))) AS station_hours
              FROM stored_features GROUP BY ALL ORDER BY month_start"""
    actual = collect_sorted(
        analysis.reporting_coverage_approx(spark, data_dir), "month_start"
    )
    for row, exact in zip(actual, run_sql(sql, data_dir).to_pylist(), strict=True):
        for name in ("month_start", "stored_rows"):
            assert row.pop(name) == exact.pop(name)
        assert row == pytest.approx(exact, rel=0.05)


def test_sketches_stay_accurate_when_merged_across_many_partitions(spark):
    readings_df = spark.range(600_000, numPartitions=24).selectExpr(
        "id DIV 6 AS station_id", "id % 6 * 1800 AS epoch_s", "pow(id, 2) AS pm2_5"
    )
    percentiles = pm25_percentiles(
        readings_df, make_df(spark, [], STATION_SCHEMA)
    ).first()
    assert_close_in_rank(percentiles, np.arange(600_000.0) ** 2)
    coverage = reporting_coverage(readings_df).first()
    assert coverage[2:] == pytest.approx((100_000, 300_000), rel=0.05)


@parametrize_exports
def test_each_station_is_assigned_to_nearest_centroid(spark, request, export):
    data_dir = request.getfixturevalue(export)
    clustered_df = analysis.station_profile_clusters(spark, data_dir)
    sql = f"""SELECT station_id, list(mean_aqi ORDER BY hour_of_day) AS profile
              FROM (SELECT station_id, hour_of_day, avg(aqi) AS mean_aqi
                    FROM ({analysis.LOCAL_READINGS_SQL}) GROUP BY ALL)
              GROUP BY ALL HAVING count(*) = 24"""
    assert_same_rows(
        clustered_df.select("station_id", "profile"), run_sql(sql, data_dir)
    )

    rows = collect_sorted(clustered_df, "station_id")
    ids = list(dict.fromkeys(row["cluster_id"] for row in rows))
    assert ids == list(range(min(4, len(rows))))
    centroids = [
        np.mean([r["profile"] for r in rows if r["cluster_id"] == i], axis=0)
        for i in ids
    ]
    for row in rows:
        distances = np.linalg.norm(np.subtract(centroids, row["profile"]), axis=1)
        assert distances.argmin() == row["cluster_id"]
        assert distances.min() == pytest.approx(row["distance"])


@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ([7, 7], [0, 0]),
        ([9, 7, 9], [0, 1, 0]),
        ([5] * 300 + [6, 7, 400], [0] * 300 + [1, 2, 3]),
    ],
)
def test_duplicate_profiles_do_not_produce_empty_clusters(spark, levels, expected):
    rows = (
        {"station_id": index, "profile": [level] * 24}
        for index, level in enumerate(levels)
    )
    clustered_df = cluster_profiles(
        make_df(spark, rows, "station_id bigint, profile array<double>")
    )
    assert [
        row["cluster_id"] for row in collect_sorted(clustered_df, "station_id")
    ] == expected


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("plumecast.models.clusters.MAX_ITERATIONS", 1)
    rows = ({"station_id": n, "profile": [n**1.5] * 24} for n in range(50))
    with pytest.raises(RuntimeError, match="not converged"):
        cluster_profiles(
            make_df(spark, rows, "station_id bigint, profile array<double>")
        )
