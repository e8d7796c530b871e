"""Running totals and lag/lead values per key, without sorting all of a key's rows in one task.

A window partitioned by the key alone sends all rows of a hot key to one task. Instead, rows are
sorted only within (key, hour). Values from other hours come from a second window over hourly
aggregates, whose size is bounded by the time span.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_MIN_HOUR_SENTINEL = -(2**31)


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to the whole partition. Unlike an unordered window, this reuses the sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated within hours and across hours separately.

    Attributes:
        value: The input expression.
        summarise: Aggregates an hour's values, given their sort keys.
        look: The window function, applied to both individual rows and hourly aggregates.
        combine: Merges the within-hour result with the result from other hours.
    """

    value: Column
    summarise: Callable[[Column, Column], Column]
    look: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def preceding_sum(value: Column) -> Scan:
    """Build a scan that sums ``value`` over preceding rows, returning 0 for the first row."""
    return Scan(
        value,
        summarise=lambda values, _: F.sum(values),
        look=lambda values, window: F.sum(values).over(preceding_rows_frame(window)),
        combine=lambda within, across: F.zeroifnull(within) + F.zeroifnull(across),
    )


def previous_value(value: Column) -> Scan:
    """Build a scan that returns the last non-null ``value`` before the current row."""
    return Scan(
        value,
        summarise=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        look=lambda values, window: F.last(values, ignorenulls=True).over(
            preceding_rows_frame(window)
        ),
    )


def next_value(value: Column) -> Scan:
    """Build a scan that returns the next row's ``value``. Wrap nullable values in a struct."""
    return Scan(
        value,
        summarise=F.min_by,
        look=lambda values, window: F.lead(values).over(window),
    )


def scan_in_order(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreakers: Sequence[str] = (),
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, ordering each key's rows by ``time_col``, then ``tiebreakers``.

    Nulls sort first; ``key`` must not be null.
    """
    hour_bucket = f"coalesce(unix_date(date({time_col})) * 24 + hour({time_col}), {_MIN_HOUR_SENTINEL})"
    df = df.withColumn("_hour", F.expr(hour_bucket))
    within_hour = Window.partitionBy(key, "_hour").orderBy(time_col, *tiebreakers)
    across_hours = Window.partitionBy(key).orderBy("_hour")
    sort_key = F.struct(time_col, *tiebreakers)
    hourly_aggregates = df.groupBy(key, "_hour").agg(
        *[
            scan.summarise(scan.value, sort_key).alias(f"_{name}")
            for name, scan in scans.items()
        ]
    )
    hourly_results = hourly_aggregates.withColumns(
        {
            f"_{name}": scan.look(F.col(f"_{name}"), across_hours)
            for name, scan in scans.items()
        }
    )
    result_cols = {
        name: scan.combine(scan.look(scan.value, within_hour), F.col(f"_{name}"))
        for name, scan in scans.items()
    }
    temp_cols = ["_hour", *[f"_{name}" for name in scans]]
    return (
        df.join(hourly_results, [key, "_hour"], "left")
        .withColumns(result_cols)
        .drop(*temp_cols)
    )


def fold_days(
    daily_df: DataFrame,
    key: str,
    date_col: str,
    initial: Column,
    step: Callable[[Column, Column], Column],
) -> DataFrame:
    """Fold each key's rows in date order, adding the state ``before`` and ``after`` each row.

    Use this for recurrences that window functions cannot express. ``step(state, row)`` returns
    the next state. ``daily_df`` must have at most one row per key and day, which bounds the size
    of the array collected for each key.
    """
    row_struct = F.struct(date_col, *daily_df.drop(key, date_col).columns)
    grouped = daily_df.groupBy(key).agg(
        F.sort_array(F.collect_list(row_struct)).alias("days")
    )
    states = F.aggregate(
        "days",
        F.array(initial),
        lambda acc, row: F.array_append(acc, step(F.element_at(acc, -1), row)),
    )
    return (
        grouped.withColumn("states", states)
        .selectExpr(key, "states", "posexplode(days) AS (position, entry)")
        .selectExpr(
            key,
            "entry.*",
            "states[position] AS before",
            "states[position + 1] AS after",
        )
    )
