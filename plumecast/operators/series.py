"""Skew-resistant window functions and scans over ordered series of any length.

`Window.partitionBy("station_id")` sends all of a station's rows to one task, and one station may
hold a third of the table. This module splits each series into blocks of bounded size. Rows are
windowed within their block, and only a few rows per block are shuffled by station:

* `with_window_columns` handles lags, leads and rolling frames. Rows near a block boundary are
  computed in a second window that contains only boundary rows. For frames of 72 rows in each
  direction, that is at most 288 rows per block, regardless of how often the station reports.
* `with_scans` handles values that depend on arbitrarily distant rows, such as row numbers or
  fills. Each block is aggregated to one summary, and the summaries are propagated along the series.

Both produce exactly the same result as a single window over the whole series.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plumecast.functions.clock import DAY_S, period_index
from plumecast.storage import materialize

BLOCK_COLUMN = "_block"
# Sentinel block ID for a series known to be short enough to fit in a single block.
WHOLE_SERIES_BLOCK = -(2**63)
# Wide frames need long blocks, or every row of an hourly station would be near a boundary.
# One-day blocks are enough for scans and single-row lags.
BLOCK_S = 30 * DAY_S


class SeriesSpec(NamedTuple):
    """The non-null key columns of a series and the sort columns that order it without ties."""

    key: Sequence[str]
    order: Sequence[str]


READING_SERIES = SeriesSpec(["station_id"], ["epoch_s"])


def assign_time_blocks(readings: DataFrame, block_s: int = BLOCK_S) -> DataFrame:
    """Assign readings to fixed-length time blocks, unless they already have a block column.

    A station has at most one reading per second, so a block holds at most `block_s` rows.
    Consecutive operators on the same blocks share one shuffle.
    """
    if BLOCK_COLUMN in readings.columns:
        return readings
    return readings.withColumn(BLOCK_COLUMN, period_index(F.col("epoch_s"), block_s))


def assign_balanced_blocks(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Range-partition rows into evenly sized blocks, even if many share a key or timestamp.

    Spark picks the boundaries by sampling, so the result is materialized to give all consumers
    the same blocks.
    """
    partitioned = df.repartitionByRange(*series.key, *series.order)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def with_window_columns(
    df: DataFrame,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int,
    after: int = 0,
    series: SeriesSpec = READING_SERIES,
) -> DataFrame:
    """Apply `add_columns(df, window)` as if `window` covered each whole series.

    The added columns may depend on at most `before` preceding and `after` following rows. Time
    blocks are assigned if `df` has no block column. The block and boundary windows reuse the same
    shuffle, so `df` is computed only once.
    """
    block_window = Window.partitionBy(*series.key, BLOCK_COLUMN).orderBy(*series.order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = assign_time_blocks(df).withColumns(
        {
            "_place": F.row_number().over(block_window),
            "_size": F.count("*").over(full_block_window),
        }
    )
    rows_before = F.col("_place") - 1
    rows_after = F.col("_size") - F.col("_place")
    is_whole_series = F.col(BLOCK_COLUMN) == WHOLE_SERIES_BLOCK
    frame_fits_block = is_whole_series | (rows_before >= before) & (rows_after >= after)
    interior_rows = add_columns(numbered, block_window).filter(frame_fits_block)

    # The remaining rows, and all rows in their frames, are within `before + after` rows of a block
    # boundary. A filter on the block alone would be pushed below the shuffle and prevent its reuse.
    boundary_input = numbered.filter(
        F.least(rows_before, rows_after) < F.when(~is_whole_series, before + after)
    )
    boundary_rows = add_columns(
        boundary_input, Window.partitionBy(*series.key).orderBy(*series.order)
    ).filter(~frame_fits_block)
    return interior_rows.unionByName(boundary_rows).drop(
        "_place", "_size", BLOCK_COLUMN
    )


def with_lag_columns(
    df: DataFrame, columns: dict[str, str], series: SeriesSpec = READING_SERIES
) -> DataFrame:
    """Add columns lagged by one row. `columns` maps each output name to its source column."""

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {name: F.lag(source).over(window) for name, source in columns.items()}
        )

    return with_window_columns(
        assign_time_blocks(df, DAY_S), add_lags, before=1, series=series
    )


class WindowFrames(NamedTuple):
    """Window frames over the preceding rows, the following rows and the whole partition.

    In `earlier` and `later`, the row nearest to the current row comes last.
    """

    earlier: WindowSpec
    later: WindowSpec
    whole: WindowSpec


def _build_window_frames(
    partition_columns: Sequence[str], order_columns: Sequence[str]
) -> WindowFrames:
    # Use a descending sort for the following rows: Spark re-evaluates a frame that ends at
    # `unboundedFollowing` for each row, which takes quadratic time.
    ascending = Window.partitionBy(*partition_columns).orderBy(*order_columns)
    descending = Window.partitionBy(*partition_columns).orderBy(
        *map(F.desc, order_columns)
    )
    return WindowFrames(
        ascending.rowsBetween(Window.unboundedPreceding, -1),
        descending.rowsBetween(Window.unboundedPreceding, -1),
        ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


class Scan(NamedTuple):
    """A running aggregate computed in three steps.

    `summary` aggregates one block. `carry` combines the summaries of preceding, following or all
    blocks. `finish` combines the carried value with the relevant rows within the current block.
    """

    summary: Column
    carry: Callable[[Column, WindowFrames], Column]
    finish: Callable[[Column, WindowFrames], Column]


def row_index() -> Scan:
    """Return a scan for the row's zero-based position in its series."""
    return Scan(
        F.count("*"),
        lambda counts, block_frames: F.coalesce(
            F.sum(counts).over(block_frames.earlier), F.lit(0)
        ),
        lambda carry, row_frames: carry + F.count("*").over(row_frames.earlier),
    )


def series_length() -> Scan:
    """Return a scan for the number of rows in the series."""
    return Scan(
        F.count("*"),
        lambda counts, block_frames: F.sum(counts).over(block_frames.whole),
        lambda carry, row_frames: carry,
    )


def total(value: Column) -> Scan:
    """Return a scan for the sum of `value` over the series."""
    return Scan(
        F.sum(value),
        lambda sums, block_frames: F.sum(sums).over(block_frames.whole),
        lambda carry, row_frames: carry,
    )


def running_total(value: Column) -> Scan:
    """Return a scan for the inclusive cumulative sum of `value`, which must not be null."""
    return Scan(
        F.sum(value),
        lambda sums, block_frames: F.zeroifnull(F.sum(sums).over(block_frames.earlier)),
        lambda carry, row_frames: carry
        + F.zeroifnull(F.sum(value).over(row_frames.earlier))
        + value,
    )


def series_max(value: Column) -> Scan:
    """Return a scan for the maximum of `value` over the series."""
    return Scan(
        F.max(value),
        lambda maxima, block_frames: F.max(maxima).over(block_frames.whole),
        lambda carry, row_frames: carry,
    )


def preceding_max(value: Column) -> Scan:
    """Return a scan for the maximum of `value` over the preceding rows."""
    return Scan(
        F.max(value),
        lambda maxima, block_frames: F.max(maxima).over(block_frames.earlier),
        lambda carry, row_frames: F.greatest(
            F.max(value).over(row_frames.earlier), carry
        ),
    )


def _last_non_null(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(window)


def previous_non_null(value: Column) -> Scan:
    """Return a scan for the nearest non-null `value` before the current reading."""
    return Scan(
        F.max_by(value, F.when(value.isNotNull(), F.col("epoch_s"))),
        lambda last_values, block_frames: _last_non_null(
            last_values, block_frames.earlier
        ),
        lambda carry, row_frames: F.coalesce(
            _last_non_null(value, row_frames.earlier), carry
        ),
    )


def next_non_null(value: Column) -> Scan:
    """Return a scan for the nearest non-null `value` after the current reading."""
    return Scan(
        F.min_by(value, F.when(value.isNotNull(), F.col("epoch_s"))),
        lambda first_values, block_frames: _last_non_null(
            first_values, block_frames.later
        ),
        lambda carry, row_frames: F.coalesce(
            _last_non_null(value, row_frames.later), carry
        ),
    )


def with_scans(
    df: DataFrame,
    scans: dict[str, Scan],
    series: SeriesSpec = READING_SERIES,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add one column per scan, assigning time blocks if `df` has no block column.

    The block summaries require a second, column-pruned pass over `df`. To avoid repeating expensive
    work, pass a cheaper DataFrame with the same rows, blocks and scanned columns as `outline`.
    """
    outline = df if outline is None else outline
    if (BLOCK_COLUMN in df.columns) != (BLOCK_COLUMN in outline.columns):
        raise ValueError("The outline must be cut into the same blocks as the rows")
    block_key = [*series.key, BLOCK_COLUMN]
    block_frames = _build_window_frames(series.key, [BLOCK_COLUMN])
    row_frames = _build_window_frames(block_key, series.order)
    carry_columns = {name: f"_carried_{name}" for name in scans}
    block_carries = (
        assign_time_blocks(outline, DAY_S)
        .groupBy(*block_key)
        .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
        .select(
            *block_key,
            *(
                scan.carry(F.col(name), block_frames).alias(carry_columns[name])
                for name, scan in scans.items()
            ),
        )
    )
    # The join partitions rows by block, so the windows that follow need no additional shuffle.
    return (
        assign_time_blocks(df, DAY_S)
        .join(block_carries.hint("shuffle_hash"), block_key)
        .select(
            *df.columns,
            *(
                scans[name].finish(F.col(carry_columns[name]), row_frames).alias(name)
                for name in scans
            ),
        )
    )
