"""Test the output and failure recovery of batch jobs that write tables."""

import random

import pytest

from plumecast.functions.aqi import GAPPED_BREAKPOINTS
from plumecast.jobs.quarantine import run_quarantine
from plumecast.operators.features import build_training_set
from plumecast.plans.store import MERGED_TABLE_SQL
from plumecast.schema import FEATURE_SCHEMA
from plumecast.sources.landing import Feeds, LandingZone
from tests.builders import (
    hour,
    write_landing_file,
    make_payload,
    reference_aqi,
    make_pollution_body,
    make_reading,
    collect_sorted,
    make_stored_row,
)

STORED = [make_stored_row(1, hour(3), aqi=70), make_stored_row(2, hour(9), aqi=None)]


def aqi_and_change(rows):
    return {
        (r["station_id"], r["epoch_s"]): (r["aqi"], r["aqi_change_rate"]) for r in rows
    }


def random_polls(count):
    """Return (station, timestamp, PM2.5) in arrival order, with many late and duplicate timestamps."""
    rng = random.Random(0)
    return [
        (
            rng.randint(1, 3),
            hour(index // 6 + rng.randint(0, 3)),
            rng.randint(0, 2_000) / 20,
        )
        for index in range(count)
    ]


def as_payloads(polls):
    return [
        make_payload(
            index,
            make_pollution_body(make_reading(epoch_s, pm2_5)),
            station_id,
            fetched_s=index // 4,
        )
        for index, (station_id, epoch_s, pm2_5) in enumerate(polls)
    ]


def replay_polls_sequentially(polls):
    table = aqi_and_change(STORED)
    for station_id, epoch_s, pm2_5 in polls:
        station_keys = [key for key in table if key[0] == station_id]
        aqi = reference_aqi(pm2_5, GAPPED_BREAKPOINTS)
        previous_aqi = table[max(station_keys)][0] if station_keys else None
        table[station_id, epoch_s] = aqi, (
            0 if previous_aqi is None else aqi - previous_aqi
        )
    return table


def test_quarantine_deduplicates_rejected_payloads(spark, tmp_path):
    # A synthetic error page, delivered twice to every feed.
    landing = write_landing_file(
        tmp_path / "landing", [make_payload(1, "<html>Timeout</html>")] * 2
    )
    for _ in range(2):
        quarantined_df = run_quarantine(
            spark, Feeds(landing, landing, landing), str(tmp_path / "aside")
        )
        assert [
            (row["feed"], row["payload"], row["reason"])
            for row in collect_sorted(quarantined_df, "feed")
        ] == [(feed, "<html>Timeout</html>", "not_json") for feed in Feeds._fields]


def test_quarantine_skips_processed_files_and_resumes_after_crash(
    spark, tmp_path, parsed_ids, crash
):
    # Synthetic truncated JSON bodies.
    feeds = Feeds(*[write_landing_file(tmp_path / "in", [make_payload(1, "{")])] * 3)
    quarantine_path = str(tmp_path / "aside")
    run_quarantine(spark, feeds, quarantine_path)
    parsed_ids.clear()
    write_landing_file(tmp_path / "in", [make_payload(2, "[")])
    crash(quarantine_path)
    with pytest.raises(OSError):
        run_quarantine(spark, feeds, quarantine_path)
    quarantined_df = run_quarantine(spark, feeds, quarantine_path)
    assert sorted(row.payload_id for row in quarantined_df.collect()) == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    assert set(parsed_ids) == {2}


def test_malformed_landing_records_are_quarantined_verbatim(spark, tmp_path):
    # Synthetic records: one truncated, one missing station_id, and one that is not JSON.
    lines = [
        '{"payload_id": 2, "cut',
        '{"payload_id": 3, "fetched_at": "2026-10-28"}',
        "~",
    ]
    (tmp_path / "polls.json").write_text("\n\n".join(lines))
    landing = LandingZone(str(tmp_path / "polls.json"), "json")
    null_station_landing = write_landing_file(
        tmp_path / "weather", [make_payload(1, "{}", station_id=None)]
    )
    quarantined_df = run_quarantine(
        spark, Feeds(landing, landing, null_station_landing), str(tmp_path / "aside")
    )
    assert [
        row["payload"]
        for row in collect_sorted(quarantined_df.filter("feed = 'current'"), "payload")
    ] == lines
    assert quarantined_df.groupBy("reason").count().collect() == [("unreadable", 7)]
