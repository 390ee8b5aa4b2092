"""Input-target correlation and AQI autocorrelation, used to measure predictive signal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from plumecast.functions.inputs import input_array, input_name
from plumecast.functions.metrics import correlation
from plumecast.operators.blocking import make_block_assigner
from plumecast.operators.forecasts import explode_horizons
from plumecast.operators.series import with_window_columns
from plumecast.schema import READING_KEY, TARGETS


def input_target_correlation(training: DataFrame) -> DataFrame:
    """Compute the correlation of each model input with each horizon's target across all stations."""
    correlation_columns = {
        horizon: f"with_{target}" for horizon, target in TARGETS.items()
    }
    return (
        training.select(
            *TARGETS.values(), F.posexplode(input_array()).alias("position", "value")
        )
        .groupBy("position")
        .agg(
            F.count("*").alias("row_count"),
            *(
                correlation(F.col("value"), F.col(target)).alias(
                    correlation_columns[horizon]
                )
                for horizon, target in TARGETS.items()
            ),
        )
        .select(
            "position", "row_count", explode_horizons(correlation=correlation_columns)
        )
        .withColumn("feature_name", input_name(F.col("position")))
        .select("feature_name", "horizon", "row_count", "correlation")
    )


def aqi_autocorrelation(
    readings: DataFrame, lags: Sequence[int] = (1, 24, 48, 72)
) -> DataFrame:
    """Compute AQI autocorrelation per station and lag, with lags measured in rows."""

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {str(lag): F.lag("aqi", lag).over(window) for lag in lags}
        )

    blocked = readings.select(*READING_KEY, "aqi").transform(
        make_block_assigner(readings)
    )
    return (
        with_window_columns(blocked, add_lags, before=max(lags))
        .unpivot(
            ["station_id", "aqi"], [str(lag) for lag in lags], "lag_rows", "past_aqi"
        )
        .filter(F.isnotnull("past_aqi"))
        .groupBy("station_id", "lag_rows")
        .agg(
            F.count("*").alias("pair_count"),
            correlation(F.col("aqi"), F.col("past_aqi")).alias("correlation"),
        )
        .withColumn("lag_rows", F.col("lag_rows").cast("long"))
    )
