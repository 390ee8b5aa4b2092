"""Column expressions for missing values and rounding."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9


def nan_as_null(column_names: Iterable[str]) -> dict[str, Column]:
    """Return per-column expressions that replace NaN with null, since Spark sorts NaN highest."""
    return {name: F.nanvl(name, F.lit(None)) for name in column_names}


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(operator.and_, (F.isnotnull(name) for name in column_names))


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even. Return null for NaN."""
    return F.rint(value).try_cast("long")


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with 0 to remove floating-point error, as in sin(pi)."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
