"""Match lessons to cycles and aggregate usage.

Lessons have no payment key: a lesson counts toward every cycle of its student that contains its
date. Lessons are pre-aggregated to one row per student and date, and payments to one per student
and hour, so the join input per student is bounded by the time span, not by the number of lessons
or plans.

Hours are represented as integer hundredths until a model outputs them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import booking_state
from unspent.functions.numbers import to_hundredths
from unspent.models.cycles import STUDENT_DAY_KEY, STUDENT_HOUR_KEY
from unspent.operators.date_ranges import RangeJoin
from unspent.settings import Settings

_CYCLE_RANGE_JOIN = RangeJoin("student_id", "booking_date", "cycle_start", "cycle_end")


def lesson_days(lessons: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    """Count ``lessons`` and sum their ``hundredths`` of an hour per student and date."""
    return lessons.groupBy("student_id", "booking_date", *extra_group_cols).agg(
        F.sum(to_hundredths("hours_booked")).alias("hundredths"),
        F.expr("count(*) AS lessons"),
    )


def aggregate_by_cycle(
    cycles: DataFrame,
    daily_lessons: DataFrame,
    settings: Settings,
    *measures: Column,
    per: Sequence[str] = tuple(STUDENT_DAY_KEY),
) -> DataFrame:
    """Aggregate daily lessons per student and cycle. Cycles without lessons are omitted."""
    ranges = cycles.select(*per, "cycle_end")
    usage = _CYCLE_RANGE_JOIN.aggregate(
        ranges, daily_lessons, *measures, longest_days=settings.cycle_days
    )
    return usage.drop("cycle_end")


def cumulative_hundredths(
    settings: Settings, counts_from: str = "booking_date"
) -> Column:
    """Build an array measure for :func:`aggregate_by_cycle`: cumulative time booked by cycle day."""
    sum_exprs = (
        f"sum(IF(datediff({counts_from}, cycle_start) <= {day}, hundredths, 0))"
        for day in range(settings.cycle_days)
    )
    return F.expr(f"array({', '.join(sum_exprs)})")


def fill_missing_usage(cumulative_col: str, settings: Settings) -> Column:
    """Replace a null :func:`cumulative_hundredths` array with an array of zeros."""
    return F.expr(
        f"coalesce({cumulative_col}, array_repeat(0L, {settings.cycle_days}))"
    )


def cycle_usage(
    cycles: DataFrame,
    daily_lessons: DataFrame,
    settings: Settings,
    *extra_measures: Column,
    counts_from: str = "booking_date",
) -> DataFrame:
    """Compute the measures required by :func:`with_usage`. Spark prunes any that are unused."""
    return aggregate_by_cycle(
        cycles,
        daily_lessons,
        settings,
        F.expr("sum(hundredths) AS hundredths"),
        F.expr("sum(lessons) AS lessons_count"),
        F.expr("max(booking_date) AS last_booking_date"),
        cumulative_hundredths(settings, counts_from).alias("hundredths_by_day"),
        *extra_measures,
        per=STUDENT_HOUR_KEY,
    )


def with_usage(cycles: DataFrame, usage: DataFrame, settings: Settings) -> DataFrame:
    """Add booked and remaining time to each cycle, including bookings after the as-of date."""
    usage_cols = {
        "hundredths": F.zeroifnull("hundredths"),
        "hundredths_by_day": fill_missing_usage("hundredths_by_day", settings),
        "lessons_count": F.zeroifnull("lessons_count"),
    }
    return (
        cycles.join(usage, STUDENT_HOUR_KEY, "left")
        .withColumns(usage_cols)
        .withColumns(booking_state())
    )
