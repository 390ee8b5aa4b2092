"""Model persistence and a registry that tracks models by name and version."""

import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumecast.functions.numeric import nan_as_null
from plumecast.models.forest import ForecastModels, for_each_horizon
from plumecast.operators.forecasts import model_name, explode_horizons
from plumecast.schema import MODEL_NAMES, REGISTRY_SCHEMA
from plumecast.storage import JsonLog, Location


class HoldoutMetrics(NamedTuple):
    """A model's evaluation metrics on the holdout set."""

    rmse: float | None
    mae: float | None
    r2: float | None


def save_models(
    spark: SparkSession, models: ForecastModels, folder: str
) -> dict[int, str]:
    """Save each model with its feature list, replacing what `load_models` finds in `folder`.

    Models are written to new paths, which are returned, then published atomically through a small
    index. A concurrent reader gets either all of the old models or all of the new ones.
    """
    base_path = f"{Location(spark, folder).qualified()}/files/{uuid.uuid4().hex}"
    paths = {
        horizon: f"{base_path}/{MODEL_NAMES[horizon]}" for horizon in models.pipelines
    }
    for_each_horizon(
        spark, lambda horizon: models.pipelines[horizon].save(paths[horizon]), paths
    )
    JsonLog(Location(spark, folder) / "index").append(list(paths.items()))
    return paths


def _load_pipelines(
    spark: SparkSession, paths: dict[int, str]
) -> dict[int, PipelineModel]:
    return for_each_horizon(
        spark, lambda horizon: PipelineModel.load(paths[horizon]), paths
    )


def load_models(spark: SparkSession, folder: str) -> ForecastModels:
    """Load the models most recently saved in `folder`. The result is empty if none were saved."""
    paths = dict(JsonLog(Location(spark, folder) / "index").last() or [])
    return ForecastModels(_load_pipelines(spark, paths))


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the highest-version entry for each horizon, or nulls if it has none.

    `shared_inputs` repeats the feature list of horizon 1's entry on every row.
    """
    entry = F.struct(*(name for name in entries.columns if name != "model_name"))
    sort_key = F.struct("model_version", "entry_id")
    latest_by_name = entries.agg(
        *(
            F.max_by(entry, F.when(F.col("model_name") == name, sort_key)).alias(name)
            for name in MODEL_NAMES.values()
        )
    )
    shared_inputs = F.col(MODEL_NAMES[1])["feature_columns"].alias("shared_inputs")
    return (
        latest_by_name.select(explode_horizons(entry=MODEL_NAMES), shared_inputs)
        .select("horizon", model_name().alias("model_name"), "entry.*", "shared_inputs")
        .withColumns(nan_as_null(HoldoutMetrics._fields))
    )


class ModelRegistry:
    """A folder with saved models and an append-only Parquet table of their entries."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.model_folder = f"{path}/models"
        self._entries = Location(spark, path) / "entries"

    def entries(self) -> DataFrame:
        if not self._entries.exists():
            return self.spark.createDataFrame([], REGISTRY_SCHEMA).limit(0)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self._entries.path)

    def append(self, entries: DataFrame) -> "ModelRegistry":
        """Append entries as a single file, so that the write is atomic."""
        columns = StructType.fromDDL(REGISTRY_SCHEMA).names
        entries.select(*columns).coalesce(1).write.mode("append").parquet(
            self._entries.path
        )
        return self

    def register(
        self,
        models: ForecastModels,
        metrics: dict[int, HoldoutMetrics],
        registered_at: datetime,
    ) -> dict[int, int]:
        """Save the models, then register each under its name's next version, regardless of metrics.

        Returns the versions. If registration fails, the models remain in `model_folder`.
        """
        if not models.pipelines:
            return {}
        paths = save_models(self.spark, models, self.model_folder)
        latest = dict(
            get_latest_entries(self.entries())
            .select("horizon", "model_version")
            .collect()
        )
        last_id = self.entries().agg(F.max("entry_id")).first()[0] or 0
        versions = {horizon: (latest[horizon] or 0) + 1 for horizon in paths}
        new_entries = [
            {
                "entry_id": last_id + horizon,
                "model_name": MODEL_NAMES[horizon],
                "model_version": versions[horizon],
                "registered_at": registered_at,
                "description": f"Random forest for the mean AQI of day {horizon} ahead",
                "feature_columns": models.inputs(horizon),
                "model_path": path,
                **metrics[horizon]._asdict(),
            }
            for horizon, path in paths.items()
        ]
        self.append(self.spark.createDataFrame(new_entries, REGISTRY_SCHEMA))
        return versions

    def load(self, pinned_versions: dict[int, int] | None = None) -> ForecastModels:
        """Load each horizon's latest model with a saved path, or its pinned version if given."""
        pinned_versions = pinned_versions or {}
        entries = self.entries().filter(F.isnotnull("model_path"))
        for horizon, version in pinned_versions.items():
            is_other_model = F.col("model_name") != MODEL_NAMES[horizon]
            entries = entries.filter(
                is_other_model | (F.col("model_version") == version)
            )
        selected_entries = (
            get_latest_entries(entries).dropna(subset="model_path").collect()
        )
        versions = {entry.horizon: entry.model_version for entry in selected_entries}
        if missing := pinned_versions.keys() - versions.keys():
            raise LookupError(
                f"No saved model has the pinned version of horizons {sorted(missing)}"
            )
        paths = {entry.horizon: entry.model_path for entry in selected_entries}
        return ForecastModels(_load_pipelines(self.spark, paths), versions)
