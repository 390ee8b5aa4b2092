"""Reader for a full deployment export: a directory with one `<table>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession

from plumecast import schema
from plumecast.sources.landing import Feeds, LandingZone
from plumecast.sources.pollution import current_readings, history_readings
from plumecast.sources.weather import hourly_weather


class Dataset:
    """The landed feeds and stored tables in `folder`, each read with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.current = LandingZone(self._path("current_payloads"))
        self.history = LandingZone(
            self._path("history_payloads"), schema=schema.HISTORY_REQUEST_SCHEMA
        )
        self.weather = LandingZone(
            self._path("weather_payloads"), schema=schema.WEATHER_REQUEST_SCHEMA
        )
        self.feeds = Feeds(self.current, self.history, self.weather)
        self.issued = LandingZone(
            self._path("forecast_runs"), schema=schema.FORECAST_RUN_SCHEMA
        )
        self.staging = self._path("staged_features")

    def stations(self) -> DataFrame:
        return self._read("stations", schema.STATION_SCHEMA)

    def stored_features(self) -> DataFrame:
        return self._read("stored_features", schema.FEATURE_SCHEMA)

    def staged_features(self) -> DataFrame:
        return self._read("staged_features", schema.UPLOAD_SCHEMA)

    def forecast_runs(self) -> DataFrame:
        """Return issued forecasts, deduplicated by `run_id`."""
        return self._read("forecast_runs", schema.FORECAST_RUN_SCHEMA).dropDuplicates(
            ["run_id"]
        )

    def model_registry(self) -> DataFrame:
        return self._read("model_registry", schema.REGISTRY_SCHEMA)

    def current_readings(self) -> DataFrame:
        return current_readings(self.current.read(self.spark))

    def history_readings(self) -> DataFrame:
        return history_readings(self.history.read(self.spark))

    def hourly_weather(self) -> DataFrame:
        return hourly_weather(self.weather.read(self.spark))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema_ddl: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(self._path(table))
