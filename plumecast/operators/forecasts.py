"""Convert raw predictions (`pred_day1` to `pred_day3`) into user-facing forecasts and alerts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumecast.functions.alerts import (
    alert_level,
    alert_message,
    day_label,
    worst_aqi,
    worst_day,
)
from plumecast.functions.aqi import category_fields, category_of
from plumecast.functions.numeric import round_half_even
from plumecast.schema import HORIZONS, MODEL_NAMES, PREDICTIONS


def explode_horizons(**columns: dict[int, str]) -> Column:
    """Generate one row per horizon, taking each named output from that horizon's column."""

    def build_struct(horizon: int) -> Column:
        fields = (
            F.col(sources[horizon]).alias(name) for name, sources in columns.items()
        )
        return F.struct(F.lit(horizon).cast("long").alias("horizon"), *fields)

    return F.inline(F.array(*map(build_struct, HORIZONS)))


def model_name() -> Column:
    """Return the registered model name for the row's `horizon`."""
    return F.element_at(F.lit(list(MODEL_NAMES.values())), F.col("horizon").cast("int"))


def round_columns(names: Iterable[str]) -> list[Column]:
    return [round_half_even(F.col(name)) for name in names]


def daily_forecast_columns() -> list[Column]:
    """Return the rounded predictions, aliased as `forecast_day1` to `forecast_day3`."""
    return [
        round_half_even(F.col(name)).alias(f"forecast_day{horizon}")
        for horizon, name in PREDICTIONS.items()
    ]


def forecast_cards(predictions: DataFrame) -> DataFrame:
    """Explode predictions by horizon and add the day label, rounded forecast and category."""
    return (
        predictions.select("*", explode_horizons(prediction=PREDICTIONS))
        .withColumn("day_label", day_label(F.col("horizon")))
        .withColumn("forecast_aqi", round_half_even(F.col("prediction")))
        .withColumns(category_fields(F.col("forecast_aqi")))
        .drop("prediction")
    )


def with_alerts(predictions: DataFrame) -> DataFrame:
    """Add the worst day, its AQI and category, and the corresponding health alert.

    All are null if any prediction is missing, so a failed forecast is never reported as safe.
    """
    forecasts = round_columns(PREDICTIONS.values())
    max_aqi = F.col("worst_aqi")
    return (
        predictions.withColumn("worst_aqi", worst_aqi(forecasts))
        .withColumns(
            {
                "worst_day": worst_day(forecasts, max_aqi),
                "category": category_of(max_aqi),
                "alert_level": alert_level(max_aqi),
            }
        )
        .withColumn(
            "message", alert_message(F.col("alert_level"), F.col("worst_day"), max_aqi)
        )
    )


def forecast_report(conditions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the current AQI, forecast and alert per horizon for each station in `conditions`.

    `predictions` must have at most one row per station. Stations without a prediction are kept.
    """
    current_conditions = conditions.select(
        "station_id",
        F.col("aqi").alias("current_aqi"),
        F.col("category").alias("current_category"),
    )
    forecasts = predictions.select(
        "station_id", F.col("event_time").alias("origin_time"), *PREDICTIONS.values()
    )
    return forecast_cards(
        with_alerts(current_conditions.join(forecasts, "station_id", "left"))
    ).select(
        "station_id",
        "horizon",
        "current_aqi",
        "current_category",
        "day_label",
        "origin_time",
        "forecast_aqi",
        "category",
        "worst_day",
        "alert_level",
        "message",
    )
