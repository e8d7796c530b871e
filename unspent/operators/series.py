"""Gap filling and windows for time series already aggregated to one row per day or month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def calendar_window(period_col: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over a whole series. Its size depends on the time span, not data volume."""
    return Window.partitionBy(*by).orderBy(period_col)


def fill_days(series: DataFrame, date_col: str, start: date, end: date) -> DataFrame:
    """Return one row per date from ``start`` through ``end``, filling missing measures with 0."""
    date_spine = series.sparkSession.range(
        0, (end - start).days + 1, numPartitions=1
    ).selectExpr(f"date_add(DATE '{start}', CAST(id AS INT)) AS {date_col}")
    filled_cols = {
        name: _coalesce_zero(F.col(name), dtype)
        for name, dtype in series.dtypes
        if name != date_col
    }
    return date_spine.join(series, date_col, "left").withColumns(filled_cols)


def fill_months(
    series: DataFrame, month_col: str, end: date, by: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill missing months from the start of each series through the month of ``end``."""
    gap_end = F.add_months(F.lead(month_col).over(calendar_window(month_col, by)), -1)
    exploded = series.withColumn("_until", F.coalesce(gap_end, F.lit(end))).selectExpr(
        "*", f"explode(sequence({month_col}, _until, INTERVAL 1 MONTH)) AS _month"
    )
    filled_cols = {
        name: _coalesce_zero(
            F.expr(f"CASE WHEN _month = {month_col} THEN {name} END"), dtype
        )
        for name, dtype in series.dtypes
        if name not in (month_col, *by)
    }
    return exploded.withColumns({**filled_cols, month_col: F.col("_month")}).drop(
        "_until", "_month"
    )


def _coalesce_zero(value: Column, dtype: str) -> Column:
    return F.coalesce(value, F.lit(0).cast(dtype))
