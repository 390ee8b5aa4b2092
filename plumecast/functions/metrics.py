"""Forecast evaluation metrics. All use map-side aggregation, so skewed groups stay cheap."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_non_constant(value: Column) -> Column:
    """Check for variation using min and max, as variance is subject to floating-point error."""
    return F.min(value) < F.max(value)


def rmse(actual: Column, prediction: Column) -> Column:
    error = actual - prediction
    return F.sqrt(F.avg(error * error))


def mae(actual: Column, prediction: Column) -> Column:
    return F.avg(F.abs(actual - prediction))


def r2(actual: Column, prediction: Column) -> Column:
    """Compute the coefficient of determination (R-squared), which may be negative.

    Return null for fewer than two rows. For constant labels, return 1 for a perfect fit, else 0.
    """
    error = actual - prediction
    return (
        F.when(F.count(error) < 2, None)
        .when(
            _is_non_constant(actual),
            1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
        )
        .otherwise((F.max(F.abs(error)) == 0).cast("double"))
    )


def regression_metrics() -> list[Column]:
    """Return `rmse`, `mae` and `r2` aggregates over the `actual` and `prediction` columns."""
    cols = F.col("actual"), F.col("prediction")
    return [rmse(*cols).alias("rmse"), mae(*cols).alias("mae"), r2(*cols).alias("r2")]


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    corr = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    clipped = F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
    return F.when(_is_non_constant(left) & _is_non_constant(right), clipped)
