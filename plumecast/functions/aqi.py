"""Convert PM2.5 concentrations to air quality index (AQI) values and health categories."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumecast.functions.numeric import round_half_even

MAX_AQI = 500
SENSITIVE_AQI_THRESHOLD = 100
UNHEALTHY_AQI_THRESHOLD = 150


class AqiBreakpoint(NamedTuple):
    """Linear mapping from concentrations `low` to `high` (µg/m³) onto AQI `bottom` to `top`."""

    low: float
    high: float
    bottom: int
    top: int


# PM2.5 breakpoints at one decimal place, used at ingest. A higher-precision value such as 12.03
# can fall in the gap between two ranges, in which case it maps to 500.
GAPPED_BREAKPOINTS = (
    AqiBreakpoint(0.0, 12.0, 0, 50),
    AqiBreakpoint(12.1, 35.4, 51, 100),
    AqiBreakpoint(35.5, 55.4, 101, 150),
    AqiBreakpoint(55.5, 150.4, 151, 200),
    AqiBreakpoint(150.5, 250.4, 201, 300),
    AqiBreakpoint(250.5, 350.4, 301, 400),
    AqiBreakpoint(350.5, 500.4, 401, 500),
)

# PM2.5 breakpoints with no gaps between ranges, used for training and serving.
CONTIGUOUS_BREAKPOINTS = (
    AqiBreakpoint(0.0, 12.05, 0, 50),
    AqiBreakpoint(12.05, 35.45, 51, 100),
    AqiBreakpoint(35.45, 55.45, 101, 150),
    AqiBreakpoint(55.45, 150.45, 151, 200),
    AqiBreakpoint(150.45, 250.45, 201, 300),
    AqiBreakpoint(250.45, 350.45, 301, 400),
    AqiBreakpoint(350.45, 500.45, 401, 500),
)


class Category(NamedTuple):
    """Name and display style for AQI values up to and including `up_to`."""

    up_to: int | None
    category: str
    marker: str
    text_color: str
    tint: str


# Health categories with their display marker and colours. The last has no upper bound.
CATEGORIES = (
    Category(50, "Good", "🟢", "#2e7d32", "#e8f5e9"),
    Category(100, "Moderate", "🟡", "#b28704", "#fff8e1"),
    Category(150, "Unhealthy for Sensitive Groups", "🟠", "#ef6c00", "#fff3e0"),
    Category(200, "Unhealthy", "🔴", "#c62828", "#ffebee"),
    Category(300, "Very Unhealthy", "🟣", "#6a1b9a", "#f3e5f5"),
    Category(None, "Hazardous", "⚫", "#7e0023", "#fce4ec"),
)
CATEGORY_COLUMNS = ["category", "marker", "text_color", "tint"]


def aqi_of(
    pm2_5: Column, scale: Sequence[AqiBreakpoint] = CONTIGUOUS_BREAKPOINTS
) -> Column:
    """Compute the AQI from the first matching range: 500 if none matches, null for null or NaN."""
    aqi_by_range = [
        F.when(
            pm2_5.between(low, high),
            (pm2_5 - low) * ((top - bottom) / (high - low)) + bottom,
        )
        for low, high, bottom, top in scale
    ]
    fallback_aqi = F.when(pm2_5.isNotNull() & ~F.isnan(pm2_5), float(MAX_AQI))
    return round_half_even(F.coalesce(*aqi_by_range, fallback_aqi))


def aqi_change(aqi: Column, previous_aqi: Column) -> Column:
    """Return the AQI difference, not divided by elapsed time, or 0 if either value is null."""
    return F.coalesce(aqi - previous_aqi, F.lit(0))


def category_of(aqi: Column, field: str = "category") -> Column:
    """Return the given field of the health category for `aqi`, or null if `aqi` is null."""
    category_index = sum((aqi > entry.up_to).cast("int") for entry in CATEGORIES[:-1])
    return F.get(F.lit([getattr(entry, field) for entry in CATEGORIES]), category_index)


def category_fields(aqi: Column) -> dict[str, Column]:
    """Return the category name, marker, text colour and tint columns for `aqi`."""
    return {field: category_of(aqi, field) for field in CATEGORY_COLUMNS}
