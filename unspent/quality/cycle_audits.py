"""Audit lessons against payment cycles: overbooking, overlapping cycles and uncovered lessons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS
from unspent.functions.numbers import (
    from_hundredths,
    to_hundredths,
    round_to_two_places,
)
from unspent.models.cycles import with_payment_window_columns
from unspent.operators.date_ranges import RangeJoin
from unspent.operators.lookup import salt_skewed_keys
from unspent.operators.ordered import (
    full_partition_frame,
    preceding_rows_frame,
    previous_value,
)
from unspent.settings import Settings
from unspent.sources.scratch import materialise


def find_overbooked_payments(cycle_usage: DataFrame, lessons: DataFrame) -> DataFrame:
    """Return overbooked payments, each with the first lesson that exceeded the purchased hours."""
    days_within_plan = (
        "size(filter(hundredths_by_day, booked -> booked <= hours_purchased * 100))"
    )
    overbooked = materialise(
        cycle_usage.filter(f"{HAS_HOURS} AND is_overbooked")
        .withColumn("day", F.expr(days_within_plan))
        .selectExpr(
            "payment_id",
            "student_id",
            "hours_purchased",
            "hours_booked_so_far",
            "price_per_hour_usd",
            "date_add(cycle_start, day) AS booking_date",
            "hours_purchased * 100 - coalesce(get(hundredths_by_day, day - 1), 0) AS room_that_day",
        )
    )
    limits = overbooked.select("student_id", "booking_date", "room_that_day").distinct()
    excess_hours = "hours_booked_so_far - hours_purchased"
    return overbooked.join(
        _find_overbooking_lessons(limits, lessons), limits.columns, "left"
    ).select(
        "payment_id",
        "student_id",
        "hours_purchased",
        F.col("hours_booked_so_far").alias("hours_booked"),
        round_to_two_places(excess_hours).alias("excess_hours"),
        round_to_two_places(f"({excess_hours}) * price_per_hour_usd").alias(
            "excess_usd"
        ),
        F.col("lesson_id").alias("crossing_lesson_id"),
        F.col("booking_date").alias("crossing_date"),
    )


def get_lessons_on_days(lessons: DataFrame, student_days: DataFrame) -> DataFrame:
    """Return lessons for the given student-date pairs, summing ``hundredths`` across duplicates."""
    lessons, salted_keys = salt_skewed_keys(
        lessons, student_days.distinct(), "student_id", spread_by="lesson_id"
    )
    return (
        lessons.join(salted_keys, salted_keys.columns, "left_semi")
        .groupBy(*student_days.columns, "booking_ts", "lesson_id")
        .agg(F.sum(to_hundredths("hours_booked")).alias("hundredths"))
    )


def _find_overbooking_lessons(limits: DataFrame, lessons: DataFrame) -> DataFrame:
    """Add the first lesson at which a student's daily running total exceeds ``room_that_day``.

    Searching by minute and then by lesson avoids joining each limit to all its lessons, and limits
    each lesson-level window partition to one minute of one student's bookings.
    """
    day_keys = ["student_id", "booking_date"]
    lesson_keys = ["booking_ts", "lesson_id"]
    candidates = materialise(
        get_lessons_on_days(lessons, limits.select(*day_keys))
    ).withColumn("minute", F.expr("hour(booking_ts) * 60 + minute(booking_ts)"))
    day_limits = limits.withColumn("room", F.col("room_that_day"))
    minute_limits = _find_first_step_over_limit(
        day_limits, candidates, day_keys, ["minute"]
    )
    return _find_first_step_over_limit(
        minute_limits, candidates, [*day_keys, "minute"], lesson_keys
    )


def _find_first_step_over_limit(
    limits: DataFrame, lessons: DataFrame, group_cols: list[str], step_cols: list[str]
) -> DataFrame:
    """Add the first step at which a group's running total exceeds each limit's ``room``.

    Works as an as-of join: limits and steps are unioned and sorted by ``room``, which for a step is
    the running total before it, and each limit is matched to the preceding step. The returned
    ``room`` is the balance remaining at the start of that step.
    """
    step_window = preceding_rows_frame(
        Window.partitionBy(*group_cols).orderBy(*step_cols)
    )
    step_offsets = (
        lessons.groupBy(*group_cols, *step_cols)
        .agg(F.sum("hundredths").alias("hundredths"))
        .withColumn("room", F.zeroifnull(F.sum("hundredths").over(step_window)))
        .select(*group_cols, "room", F.struct("room", *step_cols).alias("step"))
    )
    match_window = preceding_rows_frame(
        Window.partitionBy(*group_cols).orderBy("room", F.isnull("step"))
    )
    return (
        limits.unionByName(step_offsets, allowMissingColumns=True)
        .withColumn("found", F.last("step", ignorenulls=True).over(match_window))
        .filter("step IS NULL")
        .withColumn("room", F.expr("room - found.room"))
        .select(*limits.columns, *[f"found.{name}" for name in step_cols])
    )


def find_overlapping_cycles(
    cycles: DataFrame, lesson_days: DataFrame, settings: Settings
) -> DataFrame:
    """Return payments made during the previous payment's cycle, with the hours counted in both."""
    payment = F.struct(
        "payment_id",
        "cycle_start",
        "cycle_end",
        "hours_purchased",
        "price_per_hour_usd",
    )
    overlaps = materialise(
        with_payment_window_columns(cycles, earlier=previous_value(payment))
        .filter("cycle_start <= earlier.cycle_end")
        .selectExpr(
            "payment_id",
            "student_id",
            "earlier.payment_id AS previous_payment_id",
            "datediff(cycle_start, earlier.cycle_start) AS gap_days",
            "cycle_start AS shared_from",
            "earlier.cycle_end AS shared_to",
            """cycle_start = earlier.cycle_start
               AND hours_purchased <=> earlier.hours_purchased
               AND price_per_hour_usd = earlier.price_per_hour_usd AS is_double_charge""",
        )
    )
    range_keys = ["student_id", "shared_from", "shared_to"]
    overlap_usage = RangeJoin(
        "student_id", "booking_date", "shared_from", "shared_to"
    ).aggregate(
        overlaps.select(*range_keys),
        lesson_days,
        F.expr("sum(hundredths) AS hundredths"),
        longest_days=settings.cycle_days,
    )
    return overlaps.join(overlap_usage, range_keys, "left").select(
        "payment_id",
        "student_id",
        "previous_payment_id",
        "gap_days",
        from_hundredths("coalesce(hundredths, 0)").alias("shared_hours"),
        "is_double_charge",
    )


def summarise_uncovered_lessons(cycles: DataFrame, lesson_days: DataFrame) -> DataFrame:
    """Aggregate lessons outside any cycle, which both facts exclude, by month and cause."""
    cycle_starts = cycles.selectExpr(
        "student_id", "cycle_start AS booking_date", "cycle_end"
    ).distinct()
    date_window = Window.partitionBy("student_id").orderBy("booking_date")
    full_window = full_partition_frame(date_window)
    timeline = lesson_days.unionByName(
        cycle_starts, allowMissingColumns=True
    ).withColumns(
        {
            "paid_until": F.max("cycle_end").over(date_window),
            "last_end": F.max("cycle_end").over(full_window),
        }
    )
    cause_sql = """
        CASE WHEN last_end IS NULL THEN 'never_paid'
             WHEN paid_until IS NULL THEN 'before_first_payment'
             WHEN booking_date > last_end THEN 'after_last_cycle'
             ELSE 'between_cycles' END AS cause"""
    return (
        timeline.filter(
            "lessons IS NOT NULL AND (paid_until IS NULL OR paid_until < booking_date)"
        )
        .groupBy(
            F.trunc("booking_date", "month").alias("booking_month"), F.expr(cause_sql)
        )
        .agg(
            F.sum("lessons").alias("lessons"),
            F.count_distinct("student_id").alias("students"),
            from_hundredths("sum(hundredths)").alias("hours_booked"),
        )
    )
