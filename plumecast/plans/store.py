"""Plans that write to and inspect the feature table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.functions.aqi import GAPPED_BREAKPOINTS
from plumecast.functions.clock import DAY_S
from plumecast.jobs.backfill import run_backfill
from plumecast.jobs.hourly import run_hourly_ingest
from plumecast.jobs.materialize import run_materialization
from plumecast.operators import audit, fetch_plans, ingest, uploads
from plumecast.plans.common import (
    NOW_S,
    SQL_FEATURE_ROW,
    SQL_WINDOWS,
    format_each,
    comma_join,
    restore_feature_table,
    sql_aqi,
    sql_calendar,
    sql_instant,
    sql_qualify_latest,
    sql_utc,
)
from plumecast.plans.feeds import (
    BACKFILL_RANGES_SQL,
    CURRENT_READINGS_SQL,
    HISTORY_READINGS_SQL,
)
from plumecast.schema import (
    CALENDAR_COLUMNS,
    ELEMENT_ORDER,
    FEATURE_COLUMNS,
    FEATURE_VALUES,
    POLL_ORDER,
    POLLUTANTS,
    UPLOAD_ORDER,
)
from plumecast.sources.dataset import Dataset
from plumecast.sources.feature_store import FeatureTable
from plumecast.storage import create_working_folder

ONE_DAY_AGO = datetime.fromtimestamp(NOW_S - DAY_S, UTC)

_SQL_DERIVED = f"{sql_aqi(GAPPED_BREAKPOINTS)} AS aqi, {sql_calendar()}, {sql_instant()} AS event_time"

STORED_ROWS_SQL = f"SELECT {SQL_FEATURE_ROW} FROM stored_features"
COMPLETE_POLLS_SQL = f"""
SELECT *, {_SQL_DERIVED}
FROM ({CURRENT_READINGS_SQL})
WHERE {format_each("{} IS NOT NULL", POLLUTANTS, " AND ")}
"""


def sql_upserted(updates_sql: str) -> str:
    return f"""
    WITH written AS ({updates_sql})
    SELECT {comma_join(FEATURE_COLUMNS)} FROM written
    UNION ALL
    SELECT * FROM ({STORED_ROWS_SQL}) ANTI JOIN written USING (station_id, epoch_s)
    """


def _sql_latest_uploads(condition: str = "true") -> str:
    return f"""
    SELECT {SQL_FEATURE_ROW}, {sql_utc("uploaded_at")} AS uploaded_at
    FROM staged_features
    WHERE station_id IS NOT NULL AND epoch_s IS NOT NULL AND {condition}
    {sql_qualify_latest("station_id, epoch_s", UPLOAD_ORDER)}
    """


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the hourly job and return the feature row each complete poll would write."""
    dataset = Dataset(spark, data_dir)
    return ingest.hourly_features(
        dataset.current_readings().distinct(), dataset.stored_features()
    )


HOURLY_FEATURES_SQL = f"""
WITH newest_stored AS (
    SELECT station_id, epoch_s AS stored_s, aqi AS stored_aqi
    FROM stored_features {sql_qualify_latest("station_id", ["epoch_s"])}
), polls AS (
    SELECT *, max(struct_pack(epoch_s, fetched_at, payload_id, aqi)) OVER earlier AS newest_polled
    FROM ({COMPLETE_POLLS_SQL})
    WINDOW earlier AS (PARTITION BY station_id ORDER BY fetched_at, payload_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), compared AS (
    SELECT *, coalesce(aqi - CASE WHEN newest_polled IS NULL OR stored_s > newest_polled.epoch_s
                                  THEN stored_aqi ELSE newest_polled.aqi END, 0) AS aqi_change_rate
    FROM polls LEFT JOIN newest_stored USING (station_id)
)
SELECT payload_id, fetched_at, {comma_join(FEATURE_COLUMNS)} FROM compared
"""


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job on all landed polls and return the updated feature table."""
    dataset = Dataset(spark, data_dir)
    return run_hourly_ingest(dataset.current, restore_feature_table(dataset))


INGESTED_TABLE_SQL = sql_upserted(
    f"SELECT * FROM ({HOURLY_FEATURES_SQL}) {sql_qualify_latest('station_id, epoch_s', POLL_ORDER)}"
)


def backfill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill on the landed history and return the feature rows it would write."""
    return ingest.backfill_features(Dataset(spark, data_dir).history_readings())


BACKFILL_FEATURES_SQL = f"""
WITH kept AS (
    SELECT *, {_SQL_DERIVED}
    FROM ({HISTORY_READINGS_SQL})
    WHERE pm2_5 IS NOT NULL
    {sql_qualify_latest("station_id, epoch_s", ELEMENT_ORDER)}
), compared AS (
    SELECT *, coalesce(aqi - lag(aqi) OVER series, 0) AS aqi_change_rate FROM kept {SQL_WINDOWS}
)
SELECT {comma_join(FEATURE_COLUMNS)} FROM compared
"""


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all landed history and return the updated feature table."""
    dataset = Dataset(spark, data_dir)
    feature_table = restore_feature_table(dataset)
    run_backfill(dataset.history, feature_table)
    return feature_table.read()


BACKFILLED_TABLE_SQL = sql_upserted(BACKFILL_FEATURES_SQL)


def materialize_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged uploads and return the updated feature table."""
    dataset = Dataset(spark, data_dir)
    feature_table = restore_feature_table(dataset)
    run_materialization(dataset.staging, feature_table)
    return feature_table.read()


MERGED_TABLE_SQL = sql_upserted(_sql_latest_uploads())


def create_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create two versions of the feature table, load the second, and describe both.

    `get_or_create` is called a second time with a different description, which must be a no-op.
    """
    store_dir = create_working_folder(spark)
    table_v1, table_v2 = tables = [
        FeatureTable(spark, store_dir, version=version) for version in (1, 2)
    ]
    for table in tables:
        table.get_or_create()
    table_v2.load(Dataset(spark, data_dir).stored_features())
    for table in tables:
        table.get_or_create("Other")
    return table_v1.describe().unionByName(table_v2.describe())


TABLE_DESCRIPTIONS_SQL = """
SELECT 'aqi_features' AS table_name, table_version, ['station_id', 'epoch_s'] AS primary_key,
       'event_time' AS event_time_column, 'Hourly AQI features' AS description,
       15::BIGINT AS column_count, count(epoch_s) AS row_count,
       min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
FROM range(1, 3) versions(table_version)
LEFT JOIN (SELECT 2 AS table_version, epoch_s FROM stored_features) USING (table_version)
GROUP BY table_version
"""


def upsert_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, inserted, unchanged and updated rows in each uploaded batch."""
    dataset = Dataset(spark, data_dir)
    return uploads.batch_report(dataset.stored_features(), dataset.staged_features())


BATCH_EFFECTS_SQL = f"""
WITH writes AS (
    SELECT batch_id, uploaded_at, upload_id, {SQL_FEATURE_ROW} FROM staged_features
    UNION ALL BY NAME {STORED_ROWS_SQL}
), effects AS (
    SELECT batch_id,
           CASE WHEN station_id IS NULL OR epoch_s IS NULL THEN 'rejected'
                WHEN row_number() OVER w = 1 THEN 'inserted'
                WHEN {format_each("{0} IS DISTINCT FROM lag({0}) OVER w", FEATURE_VALUES, " OR ")}
                THEN 'updated' ELSE 'unchanged' END AS effect
    FROM writes
    WINDOW w AS (PARTITION BY station_id, epoch_s ORDER BY uploaded_at NULLS FIRST, upload_id)
)
SELECT batch_id, count(*) AS staged_rows,
       count(*) FILTER (effect = 'rejected') AS rejected_rows,
       count(*) FILTER (effect = 'inserted') AS inserted_rows,
       count(*) FILTER (effect = 'unchanged') AS unchanged_rows,
       count(*) FILTER (effect = 'updated') AS updated_rows
FROM effects
WHERE batch_id IS NOT NULL
GROUP BY batch_id
"""


def feature_table_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = ONE_DAY_AGO
) -> DataFrame:
    """Return a point-in-time snapshot of the feature table, to reproduce a past training run."""
    dataset = Dataset(spark, data_dir)
    return uploads.table_as_of(
        dataset.stored_features(), dataset.staged_features(), as_of
    )


TIME_TRAVEL_SQL = f"""
WITH written AS ({_sql_latest_uploads(f"epoch(uploaded_at) <= {ONE_DAY_AGO.timestamp()}")})
SELECT * FROM written
UNION ALL BY NAME
SELECT * FROM ({STORED_ROWS_SQL}) ANTI JOIN written USING (station_id, epoch_s)
"""


def latest_stored_aqi(
    spark: SparkSession, data_dir: str, now_s: int = NOW_S
) -> DataFrame:
    """Return each station's latest stored AQI and its age in seconds."""
    latest_df = ingest.latest_aqi(Dataset(spark, data_dir).stored_features())
    return latest_df.withColumn("age_s", now_s - F.col("epoch_s"))


LATEST_STORED_AQI_SQL = f"""
SELECT station_id, epoch_s, aqi, {NOW_S} - epoch_s AS age_s
FROM stored_features {sql_qualify_latest("station_id", ["epoch_s"])}
"""


def stored_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per station that training would drop or misread, such as a false AQI of 500."""
    return audit.audit_features(Dataset(spark, data_dir).stored_features())


FEATURE_AUDIT_SQL = f"""
SELECT station_id, count(*) AS stored_rows,
       count(*) FILTER (epoch_s <= 1700000010) AS early_rows,
       count(*) FILTER (epoch_s % 3600 <> 0) AS off_hour_rows,
       count(*) FILTER (pm2_5 IS NULL OR pm2_5 <= 0) AS bad_pm25_rows,
       count(*) FILTER ({format_each("{} IS NULL", POLLUTANTS[1:], " OR ")}) AS incomplete_rows,
       count(*) FILTER (aqi = 500 AND {sql_aqi()} < 500) AS false_500_rows,
       count(*) FILTER ({format_each("kept.{0} IS DISTINCT FROM utc.{0}", CALENDAR_COLUMNS, " OR ")})
           AS non_utc_rows
FROM ({STORED_ROWS_SQL}) kept
JOIN (SELECT station_id, epoch_s, {sql_calendar()} FROM stored_features) utc
USING (station_id, epoch_s)
GROUP BY station_id
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly readings, which widen row-based windows and need a backfill."""
    return audit.find_reading_gaps(Dataset(spark, data_dir).stored_features())


READING_GAPS_SQL = f"""
WITH covered AS (
    SELECT DISTINCT station_id, date_trunc('hour', {sql_instant()}) AS hour_start
    FROM stored_features
), neighbours AS (
    SELECT station_id, hour_start + INTERVAL 1 HOUR AS gap_start,
           lead(hour_start) OVER (PARTITION BY station_id ORDER BY hour_start) AS gap_end
    FROM covered
)
SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM neighbours
WHERE gap_start < gap_end
"""


def gap_backfill_ranges(
    spark: SparkSession, data_dir: str, now_s: int = NOW_S
) -> DataFrame:
    """Return the weekly history requests needed to backfill the table's missing hours."""
    stations_df = Dataset(spark, data_dir).stations()
    return fetch_plans.gap_ranges(reading_gaps(spark, data_dir), stations_df, now_s)


GAP_RANGES_SQL = f"""
WITH missing AS (
    SELECT station_id, gap_start, epoch(unnest(range(gap_start, gap_end, INTERVAL 1 HOUR))) AS at_s
    FROM ({READING_GAPS_SQL})
), ranges AS ({BACKFILL_RANGES_SQL})
SELECT station_id, range_start, range_end,
       count(DISTINCT gap_start) AS gap_count, count(*) AS missing_hours, lat, lon
FROM missing JOIN ranges USING (station_id)
WHERE range_start <= at_s AND at_s < range_end
GROUP BY ALL
"""
