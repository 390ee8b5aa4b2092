"""Backfill job: convert all landed history into feature rows and bulk upsert them."""

import logging
from typing import NamedTuple

from pyspark.sql import Observation
from pyspark.sql import functions as F

from plumecast.jobs.run_log import RunLog
from plumecast.operators.ingest import backfill_features
from plumecast.sources.feature_store import FeatureTable
from plumecast.sources.landing import LandingZone
from plumecast.sources.pollution import history_readings

JOB = "backfill"

log = logging.getLogger(__name__)


class BackfillReport(NamedTuple):
    readings_read: int
    rows_saved: int


def run_backfill(landing: LandingZone, features: FeatureTable) -> BackfillReport:
    """Stage historical feature rows, then publish them atomically. The load is idempotent."""
    table = features.get_or_create()
    with RunLog(features, JOB).run() as counts:
        read_obs = Observation()
        write_obs = Observation()
        row_count = F.count("*").alias("rows")
        readings = history_readings(landing.read(features.spark)).observe(
            read_obs, row_count
        )
        staged = table.stage(backfill_features(readings).observe(write_obs, row_count))
        if staged.folders != table.head().folders:
            counts.update(
                readings_read=read_obs.get["rows"], rows_saved=write_obs.get["rows"]
            )
        else:
            # Spark drops the observations when it optimizes away an empty plan.
            counts.update(readings_read=readings.count(), rows_saved=0)
        table.publish(staged)
    log.info("Backfill of %s succeeded: %s", features.path, counts)
    return BackfillReport(**counts)
