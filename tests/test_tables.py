import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plumecast.schema import FEATURE_SCHEMA
from plumecast.sources import keyed_table
from plumecast.sources.keyed_table import KeyedTable, TableSpec
from plumecast.storage import (
    JsonLog,
    Location,
    materialize,
    get_shared_folder,
    create_working_folder,
)
from tests.builders import make_df, hour

SPEC = TableSpec("epoch_s bigint, value bigint", ["epoch_s"], "For tests", "epoch_s")
OCTOBER, NOVEMBER = hour(0), hour(500)
FIRST_DAY = hour(0) // 86_400


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable.get_or_create(spark, str(tmp_path), SPEC)


def rows(table, values):
    return make_df(
        table.spark,
        ({"epoch_s": k, "value": v} for k, v in values.items()),
        SPEC.schema,
    )


def collect_as_dict(df):
    return dict(df.collect())


@pytest.mark.parametrize("sparse_rows", [0, 3, 100])
def test_upserts_and_deletes_behave_like_a_dict(table, monkeypatch, sparse_rows):
    monkeypatch.setattr(keyed_table, "SPARSE_ROWS", sparse_rows)
    rng, expected = random.Random(0), {}
    keys = [-1, 2**62, *(hour(150 * index) for index in range(8))]
    for _ in range(5):
        changes = {key: rng.choice([-1, None, 1, 2, 3]) for key in rng.sample(keys, 5)}
        table.upsert(rows(table, changes), delete_where=F.col("value") == -1)
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_staged_rows_are_not_visible_until_published(table):
    staged = table.stage(rows(table, {OCTOBER: 1}))
    assert collect_as_dict(table.read()) == {}
    table.publish(staged)
    assert collect_as_dict(table.read()) == {OCTOBER: 1}


def test_failed_commit_leaves_table_unchanged(table, crash):
    table.upsert(rows(table, {OCTOBER: 1}))
    crash(table.path)
    with pytest.raises(OSError):
        table.upsert(rows(table, {OCTOBER: 2, NOVEMBER: 2}))
    table.upsert(rows(table, {NOVEMBER + 1: 3}))
    assert collect_as_dict(table.read()) == {OCTOBER: 1, NOVEMBER + 1: 3}


def test_publish_rejects_stale_commit_after_concurrent_write(table):
    stale_commit = table.stage(rows(table, {OCTOBER: 1}))
    table.upsert(rows(table, {OCTOBER: 2}))
    with pytest.raises(FileExistsError):
        table.publish(stale_commit)
    assert collect_as_dict(table.read()) == {OCTOBER: 2}


@pytest.mark.usefixtures("folder_per_day")
def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(table):
    table.upsert(rows(table, {hour(0): 1, hour(24): 1}))
    snapshot_df = table.read()
    first_day_files = table.read([FIRST_DAY]).inputFiles()
    table.upsert(rows(table, {hour(24): 2}))
    assert collect_as_dict(table.read()) == {hour(0): 1, hour(24): 2}
    assert collect_as_dict(snapshot_df) == {hour(0): 1, hour(24): 1}
    assert table.read([FIRST_DAY]).inputFiles() == first_day_files
    assert table.days(after=1) == [FIRST_DAY + 1]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        f"day={FIRST_DAY + 1}"
    ]


def test_read_is_a_plain_scan_after_repeated_upserts(table):
    for value in range(3):
        table.upsert(rows(table, {OCTOBER: value, NOVEMBER + value: value}))
    assert (
        table.read()._jdf.queryExecution().optimizedPlan().nodeName()
        == "LogicalRelation"
    )


def test_sparse_days_share_a_file_and_can_be_read_individually(table):
    table.upsert(rows(table, {hour(0): 1, hour(24): 2}))
    assert len(table.read().inputFiles()) == 1
    assert collect_as_dict(table.read(table.days_of(rows(table, {hour(25): 0})))) == {
        hour(24): 2
    }
    assert set(keyed_table.epoch_day_range(hour(0), hour(24))) == set(table.days())


def test_json_log_returns_latest_entry(spark, tmp_path):
    log = JsonLog(Location(spark, str(tmp_path)))
    assert log.last() is None
    for number in range(1, 19):
        log.append({"number": number})
        assert (log.last_number(), log.last()) == (number, {"number": number})


def test_working_folders_are_unique_and_in_shared_storage(spark):
    first = create_working_folder(spark)
    second = create_working_folder(spark)
    assert first != second
    assert second.startswith(get_shared_folder(spark))


def test_materialized_df_is_independent_of_source_and_executor_storage(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "source"))
    materialized_df = materialize(spark.read.parquet(str(tmp_path / "source")))
    (tmp_path / "source").rename(tmp_path / "elsewhere")
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2, 3, 4]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
