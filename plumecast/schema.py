"""Column groups and table schemas shared across the library."""

READING_KEY = ["station_id", "epoch_s"]

POLLUTANTS = ["pm2_5", "pm10", "co", "no2", "o3", "so2"]
CALENDAR_COLUMNS = ["hour_of_day", "day_of_month", "month_of_year", "day_of_week"]
WEATHER_COLUMNS = ["temperature", "humidity", "wind_speed", "precipitation"]

FEATURE_VALUES = [
    "aqi",
    *POLLUTANTS,
    *CALENDAR_COLUMNS,
    "aqi_change_rate",
    "event_time",
]
FEATURE_COLUMNS = [*READING_KEY, *FEATURE_VALUES]

# Windows are row-based and treat this many rows as one day.
ROWS_PER_DAY = 24
LAGS = {offset: f"aqi_lag_{offset}h" for offset in (24, 48, 72)}
AQI_TRENDS = [*LAGS.values(), "aqi_rolling_mean_24h", "aqi_rolling_std_24h"]
WEATHER_TRENDS = [
    "humidity_change_24h",
    "wind_speed_rolling_mean_24h",
    "precipitation_sum_24h",
]
CYCLICAL_COLUMNS = ["month_sin", "month_cos", "hour_sin", "hour_cos"]

HORIZONS = [1, 2, 3]
TARGETS = {horizon: f"future_aqi_day{horizon}" for horizon in HORIZONS}
PREDICTIONS = {horizon: f"pred_day{horizon}" for horizon in HORIZONS}
VERSIONS = {horizon: f"version_day{horizon}" for horizon in HORIZONS}
MODEL_NAMES = {horizon: f"aqi_day{horizon}" for horizon in HORIZONS}

# The 25 model inputs, in the order the random forest models expect.
MODEL_INPUTS = [
    *POLLUTANTS,
    "day_of_week",
    "aqi_change_rate",
    "aqi",
    *AQI_TRENDS,
    *CYCLICAL_COLUMNS,
    *WEATHER_COLUMNS,
    *WEATHER_TRENDS,
]

TRAINING_COLUMNS = [
    *FEATURE_COLUMNS,
    *WEATHER_COLUMNS,
    *AQI_TRENDS,
    *WEATHER_TRENDS,
    *CYCLICAL_COLUMNS,
    *TARGETS.values(),
]
EXAMPLE_COLUMNS = [*READING_KEY, *MODEL_INPUTS, *TARGETS.values()]

# Sort keys for deduplication: the version of a record that sorts highest is the latest.
POLL_ORDER = ["fetched_at", "payload_id"]
ELEMENT_ORDER = [*POLL_ORDER, "list_index"]
UPLOAD_ORDER = ["uploaded_at", "upload_id"]
RUN_ORDER = ["issued_at", "run_id"]

POLLUTANT_SCHEMA = ", ".join(f"{name} double" for name in POLLUTANTS)
WEATHER_SCHEMA = ", ".join(f"{name} double" for name in WEATHER_COLUMNS)

FEATURE_SCHEMA = (
    f"station_id bigint, epoch_s bigint, aqi bigint, {POLLUTANT_SCHEMA}, hour_of_day bigint, "
    "day_of_month bigint, month_of_year bigint, day_of_week bigint, aqi_change_rate bigint, "
    "event_time timestamp"
)
UPLOAD_SCHEMA = (
    f"upload_id bigint, batch_id bigint, uploaded_at timestamp, {FEATURE_SCHEMA}"
)
TRAINING_SCHEMA = ", ".join(
    [
        FEATURE_SCHEMA,
        *(f"{name} double" for name in TRAINING_COLUMNS[len(FEATURE_COLUMNS) :]),
    ]
)

PAYLOAD_SCHEMA = (
    "payload_id bigint, station_id bigint, fetched_at timestamp, payload string"
)
HISTORY_REQUEST_SCHEMA = f"{PAYLOAD_SCHEMA}, range_start bigint, range_end bigint"
WEATHER_REQUEST_SCHEMA = f"{PAYLOAD_SCHEMA}, start_date date, end_date date"

STATION_SCHEMA = (
    "station_id bigint, station_name string, district string, lat double, lon double, "
    "utc_offset_s bigint"
)
FORECAST_RUN_SCHEMA = (
    "run_id bigint, station_id bigint, issued_at timestamp, origin_s bigint, "
    "pred_day1 double, pred_day2 double, pred_day3 double, "
    "version_day1 bigint, version_day2 bigint, version_day3 bigint"
)
REGISTRY_SCHEMA = (
    "model_name string, model_version bigint, registered_at timestamp, "
    "rmse double, mae double, r2 double, description string, feature_columns array<string>, "
    "entry_id bigint, model_path string"
)
