"""Skew-handling operators match naive implementations that partition by station only."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plumecast.operators import series
from plumecast.operators.blocking import make_block_assigner
from plumecast.operators.lookup import join_on_station
from plumecast.operators.series import (
    BLOCK_COLUMN,
    SeriesSpec,
    assign_balanced_blocks,
    assign_time_blocks,
)
from tests.builders import make_df
from tests.compare import assert_same_rows

parametrize_block_sizes = pytest.mark.parametrize("block_s", [1, 13, 150, 10**6])


@pytest.fixture(scope="module")
def readings(spark):
    """Return readings for four stations: dense, sparse, single-row and all-null."""
    rng = random.Random(0)
    rows = [
        {"station_id": station_id, "epoch_s": epoch_s}
        | ({"x": rng.randrange(1_000)} if rng.random() < non_null_rate else {})
        for station_id, (count, non_null_rate) in enumerate(
            [(700, 0.9), (40, 0.2), (1, 1), (30, 0)]
        )
        for epoch_s in rng.sample(range(-500, 500), count)
    ]
    return make_df(
        spark, rows, "station_id bigint, epoch_s bigint, x bigint"
    ).repartition(3)


@parametrize_block_sizes
@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 4), (9, 5), (60, 60)])
def test_window_columns_are_independent_of_block_size(readings, block_s, before, after):
    def add_columns(df, window):
        frame_times = F.collect_list("epoch_s").over(window.rowsBetween(-before, after))
        return df.withColumns(
            {"seen": frame_times, "back": F.lag("x", before).over(window)}
        )

    actual_df = series.with_window_columns(
        assign_time_blocks(readings, block_s), add_columns, before, after
    )
    assert_same_rows(
        actual_df,
        add_columns(readings, Window.partitionBy("station_id").orderBy("epoch_s")),
    )


@parametrize_block_sizes
def test_scans_are_independent_of_block_size(readings, block_s):
    x = F.col("x")
    station_window = Window.partitionBy("station_id")
    preceding = station_window.orderBy("epoch_s").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = station_window.orderBy("epoch_s").rowsBetween(
        1, Window.unboundedFollowing
    )
    scans_and_windows = {
        "index": (series.row_index(), F.count("*").over(preceding)),
        "length": (series.series_length(), F.count("*").over(station_window)),
        "top": (series.series_max(x), F.max(x).over(station_window)),
        "top_so_far": (series.preceding_max(x), F.max(x).over(preceding)),
        "last": (
            series.previous_non_null(x),
            F.last(x, ignorenulls=True).over(preceding),
        ),
        "next": (series.next_non_null(x), F.first(x, ignorenulls=True).over(following)),
    }
    scans = {name: scan for name, (scan, _) in scans_and_windows.items()}
    window_columns = {name: column for name, (_, column) in scans_and_windows.items()}
    actual_df = series.with_scans(assign_time_blocks(readings, block_s), scans).drop(
        BLOCK_COLUMN
    )
    assert_same_rows(actual_df, readings.withColumns(window_columns))


@pytest.mark.usefixtures("small_blocks")
def test_block_assigner_splits_only_high_volume_stations_by_reporting_rate(spark):
    station_specs = {1: (200, 3_600), 2: (1_000, 3_600), 3: (1_000, 900)}
    keys = [
        (station, n * step_s)
        for station, (count, step_s) in station_specs.items()
        for n in range(count)
    ]
    df = spark.createDataFrame(keys, ["station_id", "epoch_s"])
    block_counts_df = (
        df.transform(make_block_assigner(df))
        .groupBy("station_id", BLOCK_COLUMN)
        .count()
    )
    block_stats_df = block_counts_df.groupBy("station_id").agg(
        F.count("*"), F.max("count")
    )
    assert sorted(block_stats_df.collect()) == [(1, 1, 200), (2, 6, 192), (3, 6, 192)]


def test_with_scans_rejects_outline_without_block_column(readings):
    with pytest.raises(ValueError):
        series.with_scans(
            assign_time_blocks(readings),
            {"index": series.row_index()},
            outline=readings,
        )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing, which would merge the small partitions into one block."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("uncoalesced")
def test_balanced_blocks_split_rows_with_same_key_and_timestamp(spark):
    skewed_df = spark.range(8_000).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key", "0 AS instant", "id"
    )
    spec = SeriesSpec(["key"], ["instant", "id"])
    blocked_df = assign_balanced_blocks(skewed_df, spec)
    assert (
        blocked_df.groupBy(BLOCK_COLUMN).count().agg(F.max("count")).first()[0] < 2_000
    )

    previous_id = F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    expected_df = skewed_df.withColumn("previous", previous_id)
    assert_same_rows(
        series.with_lag_columns(blocked_df, {"previous": "id"}, spec), expected_df
    )
    scans = {"previous": series.preceding_max(F.col("id"))}
    assert_same_rows(
        series.with_scans(blocked_df, scans, spec).drop(BLOCK_COLUMN), expected_df
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
@pytest.mark.parametrize("limit", [0, 10**6], ids=["salted", "broadcast"])
def test_salted_and_broadcast_station_joins_match_plain_join(
    spark, readings, how, limit, capsys
):
    rows = [
        {"station_id": 0, "name": "dense"},
        {"station_id": 2},
        {"station_id": 9, "name": "new"},
    ]
    stations_df = make_df(spark, rows, "station_id bigint, name string")
    joined_df = join_on_station(readings, stations_df, how, broadcast_limit=limit)
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == bool(limit)
    assert_same_rows(joined_df, readings.join(stations_df, "station_id", how))
