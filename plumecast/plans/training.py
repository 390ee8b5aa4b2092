"""Plans for each stage of building the training set from stored features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.functions.aqi import aqi_of
from plumecast.functions.clock import instant
from plumecast.functions.inputs import input_array
from plumecast.functions.numeric import nan_as_null
from plumecast.jobs.materialize import run_materialization
from plumecast.jobs.training_table import run_training_table
from plumecast.operators import cleaning, features, split
from plumecast.operators.blocking import make_block_assigner
from plumecast.plans.common import (
    SQL_CYCLICAL_FEATURES,
    SQL_WINDOWS,
    USABLE_READINGS_SQL,
    format_each,
    comma_join,
    restore_feature_table,
    sql_aqi,
    sql_calendar,
    sql_denoise,
    sql_instant,
)
from plumecast.plans.feeds import HOURLY_WEATHER_SQL
from plumecast.plans.store import MERGED_TABLE_SQL, STORED_ROWS_SQL
from plumecast.schema import (
    CALENDAR_COLUMNS,
    CYCLICAL_COLUMNS,
    ROWS_PER_DAY,
    FEATURE_COLUMNS,
    HORIZONS,
    LAGS,
    MODEL_INPUTS,
    POLLUTANTS,
    READING_KEY,
    TARGETS,
    TRAINING_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_TRENDS,
)
from plumecast.sources.dataset import Dataset
from plumecast.storage import materialize, create_working_folder


def _sql_full_window_agg(aggregate: str, column: str, window: str = "last_day") -> str:
    is_full_window = f"count({column}) OVER {window} = 24"
    return f"CASE WHEN {is_full_window} THEN {aggregate}({column}) OVER {window} END"


_SQL_AQI_TRENDS = f"""
{format_each("(lag(aqi, {0}) OVER series)::DOUBLE AS aqi_lag_{0}h", LAGS)},
{_sql_full_window_agg("avg", "aqi")} AS aqi_rolling_mean_24h,
{_sql_full_window_agg("stddev_samp", "aqi")} AS aqi_rolling_std_24h
"""
_SQL_WEATHER_TRENDS = f"""
{sql_denoise("humidity - lag(humidity, 24) OVER series")} AS humidity_change_24h,
{_sql_full_window_agg("avg", "wind_speed")} AS wind_speed_rolling_mean_24h,
{_sql_full_window_agg("sum", "precipitation")} AS precipitation_sum_24h
"""
SQL_TARGETS = format_each(
    _sql_full_window_agg("avg", "aqi", "day{0}") + " AS future_aqi_day{0}", HORIZONS
)


def aqi_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored row's AQI with the contiguous breakpoints of training and serving."""
    stored_df = (
        Dataset(spark, data_dir).stored_features().withColumns(nan_as_null(["pm2_5"]))
    )
    return stored_df.select(*READING_KEY, "pm2_5", aqi_of(F.col("pm2_5")).alias("aqi"))


CONTIGUOUS_AQI_SQL = f"""
SELECT station_id, epoch_s, pm2_5, {sql_aqi()} AS aqi FROM ({STORED_ROWS_SQL})
"""


def local_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features and their cyclical encodings in each station's local time."""
    dataset = Dataset(spark, data_dir)
    offsets_df = dataset.stations().select("station_id", "utc_offset_s")
    calendar_df = features.with_local_calendar(dataset.stored_features(), offsets_df)
    return features.with_cyclical_features(calendar_df).select(
        *READING_KEY, *CALENDAR_COLUMNS, *CYCLICAL_COLUMNS
    )


LOCAL_CALENDAR_SQL = f"""
SELECT *, {SQL_CYCLICAL_FEATURES}
FROM (
    SELECT station_id, epoch_s, {sql_calendar("epoch_s + coalesce(utc_offset_s, 0)")}
    FROM stored_features LEFT JOIN stations USING (station_id)
)
"""


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows valid for training, with AQI and its change rate recomputed."""
    return cleaning.clean_history(Dataset(spark, data_dir).stored_features())


CLEAN_HISTORY_SQL = f"""
SELECT station_id, epoch_s, row_number() OVER series - 1 AS row_index, aqi,
       {comma_join(POLLUTANTS)}, {comma_join(CALENDAR_COLUMNS)},
       coalesce(aqi - lag(aqi) OVER series, 0) AS aqi_change_rate, {sql_instant()} AS event_time
FROM ({USABLE_READINGS_SQL}) {SQL_WINDOWS}
"""


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join clean readings to complete weather rows on station and exact timestamp."""
    dataset = Dataset(spark, data_dir)
    joined_df = cleaning.history_with_weather(
        dataset.stored_features(), dataset.hourly_weather()
    )
    return joined_df.select(*FEATURE_COLUMNS, *WEATHER_COLUMNS)


HISTORY_WITH_WEATHER_SQL = f"""
SELECT {comma_join(FEATURE_COLUMNS)}, {comma_join(WEATHER_COLUMNS)}
FROM ({CLEAN_HISTORY_SQL}) JOIN ({HOURLY_WEATHER_SQL}) USING (station_id, event_time)
WHERE {format_each("{} IS NOT NULL", WEATHER_COLUMNS, " AND ")}
"""


def aqi_lags_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and the 24-row rolling mean and standard deviation of stored AQI per station."""
    stored_df = Dataset(spark, data_dir).stored_features()
    return features.with_aqi_trends(stored_df.select(*READING_KEY, "aqi"))


AQI_TRENDS_SQL = f"""
SELECT station_id, epoch_s, aqi, {_SQL_AQI_TRENDS} FROM stored_features {SQL_WINDOWS}
"""


def weather_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute humidity change, mean wind speed and total precipitation over 24 trailing rows."""
    trends_df = features.with_weather_trends(Dataset(spark, data_dir).hourly_weather())
    event_time = instant(F.col("epoch_s")).alias("event_time")
    return trends_df.select("station_id", event_time, *WEATHER_TRENDS)


WEATHER_TRENDS_SQL = f"""
SELECT station_id, event_time, {_SQL_WEATHER_TRENDS}
FROM (SELECT *, epoch(event_time) AS epoch_s FROM ({HOURLY_WEATHER_SQL})) {SQL_WINDOWS}
"""


def forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean stored AQI for the next three days, from each station's 24th row on."""
    stored_df = Dataset(spark, data_dir).stored_features()
    labelled_df = features.with_targets(
        stored_df.transform(make_block_assigner(stored_df)), ROWS_PER_DAY - 1
    )
    return labelled_df.select(*READING_KEY, *TARGETS.values())


FORWARD_TARGETS_SQL = f"""
SELECT station_id, epoch_s, {format_each("CASE WHEN place >= 24 THEN {0} END AS {0}", TARGETS.values())}
FROM (SELECT *, row_number() OVER series AS place, {SQL_TARGETS} FROM stored_features {SQL_WINDOWS})
"""


def fill_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing pollutant values by backward fill, falling back to forward fill."""
    return cleaning.fill_missing(Dataset(spark, data_dir).stored_features())


_SQL_FILLED = "coalesce(first({0} IGNORE NULLS) OVER onwards, last({0} IGNORE NULLS) OVER series) AS new_{0}"
FILLED_READINGS_SQL = f"""
SELECT station_id, epoch_s, {format_each("new_{0} AS {0}", POLLUTANTS)},
       {format_each("({0} IS DISTINCT FROM new_{0})::BIGINT", POLLUTANTS, " + ")} AS filled_values
FROM (
    SELECT *, {format_each(_SQL_FILLED, POLLUTANTS)}
    FROM ({STORED_ROWS_SQL})
    {SQL_WINDOWS}, onwards AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
"""


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 25 model inputs and three forward targets per reading, dropping incomplete rows."""
    dataset = Dataset(spark, data_dir)
    return features.build_training_set(
        dataset.stored_features(), dataset.hourly_weather()
    )


LABELLED_INPUTS_SQL = f"""
SELECT *, {_SQL_AQI_TRENDS}, {_SQL_WEATHER_TRENDS}, {SQL_CYCLICAL_FEATURES}, {SQL_TARGETS}
FROM ({HISTORY_WITH_WEATHER_SQL}) {SQL_WINDOWS}
"""
TRAINING_SET_SQL = f"SELECT * FROM ({LABELLED_INPUTS_SQL}) WHERE COLUMNS(*) IS NOT NULL"


def training_set_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set, merge the staged uploads, refresh the set and return the changes."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_working_folder(spark)
    feature_table = restore_feature_table(dataset)
    weather_df = materialize(dataset.hourly_weather())
    run_training_table(feature_table, weather_df, output_dir)
    run_materialization(dataset.staging, feature_table)
    return run_training_table(feature_table, weather_df, output_dir)


_SQL_ABS_DIFFS = format_each(
    "abs(old.{0} - new.{0})",
    (name for name in TRAINING_COLUMNS if name != "event_time"),
)
TRAINING_SET_CHANGES_SQL = f"""
WITH merged AS ({MERGED_TABLE_SQL}),
     old AS ({TRAINING_SET_SQL}),
     new AS (WITH stored_features AS (FROM merged) {TRAINING_SET_SQL})
SELECT station_id, epoch_s,
       CASE WHEN old.aqi IS NULL THEN 'added' WHEN new.aqi IS NULL THEN 'removed'
            WHEN greatest({_SQL_ABS_DIFFS}) > 1e-6 THEN 'changed' END AS change_kind,
       {format_each("new.{}", TARGETS.values())}
FROM old FULL JOIN new USING (station_id, epoch_s)
WHERE change_kind IS NOT NULL
"""


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's 25 inputs as an array in model order, along with its targets."""
    features_col = input_array().alias("features")
    return training_set(spark, data_dir).select(
        *READING_KEY, features_col, *TARGETS.values()
    )


FEATURE_VECTORS_SQL = f"""
SELECT station_id, epoch_s, [{format_each("{}::DOUBLE", MODEL_INPUTS)}] AS features,
       {comma_join(TARGETS.values())}
FROM ({TRAINING_SET_SQL})
"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the earliest 85% of each station's rows to the train split and the rest to test."""
    return split.chronological_split(
        materialize(training_set(spark, data_dir).select(*READING_KEY))
    )


SPLIT_TRAINING_SET_SQL = f"""
SELECT *, row_number() OVER series - 1 AS row_index,
       CASE WHEN row_index < floor(0.85 * count(*) OVER (PARTITION BY station_id))
            THEN 'train' ELSE 'test' END AS split
FROM ({TRAINING_SET_SQL}) {SQL_WINDOWS}
"""
CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT station_id, epoch_s, row_index, split FROM ({SPLIT_TRAINING_SET_SQL})
"""


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining per station after each stage of the training pipeline."""
    dataset = Dataset(spark, data_dir)
    stored_df = dataset.stored_features()
    return split.stage_row_counts(
        stored_df, features.build_labelled_inputs(stored_df, dataset.hourly_weather())
    )


STAGE_ROW_COUNTS_SQL = f"""
SELECT station_id,
       count(*) FILTER (stage = 'stored') AS stored_rows,
       count(*) FILTER (stage = 'clean') AS clean_rows,
       count(*) FILTER (stage = 'joined') AS joined_rows,
       count(*) FILTER (stage IN ('train', 'test')) AS feature_rows,
       count(*) FILTER (stage = 'train') AS train_rows,
       count(*) FILTER (stage = 'test') AS test_rows
FROM (
    SELECT station_id, 'stored' AS stage FROM stored_features
    UNION ALL SELECT station_id, 'clean' FROM ({CLEAN_HISTORY_SQL})
    UNION ALL SELECT station_id, 'joined' FROM ({HISTORY_WITH_WEATHER_SQL})
    UNION ALL SELECT station_id, split FROM ({CHRONOLOGICAL_SPLIT_SQL})
)
GROUP BY station_id
"""
