"""The lesson fact table, which attributes each lesson to at most one cycle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.numbers import round_to_two_places
from unspent.models.cycles import PAYMENT_ORDER
from unspent.operators.date_ranges import RangeJoin

_INTERVAL_RANGE_JOIN = RangeJoin(
    "student_id", "booking_date", "first_date", "last_date"
)


def build_lesson_fact(lessons: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return one row per lesson, priced from the latest payment whose cycle covers it."""
    intervals = _build_coverage_intervals(cycles)
    return _INTERVAL_RANGE_JOIN.look_up(
        lessons, intervals, block_days=7, spread_by="lesson_id"
    ).select(
        "lesson_id",
        "student_id",
        "booking_date",
        "hours_booked",
        F.zeroifnull("covering_cycles").alias("covering_cycles"),
        "latest.payment_id",
        F.expr("datediff(booking_date, date(latest.payment_ts)) AS day_in_cycle"),
        round_to_two_places("hours_booked * latest.price_per_hour_usd").alias(
            "lesson_value_usd"
        ),
    )


def _build_coverage_intervals(cycles: DataFrame) -> DataFrame:
    """Split each student's paid periods into intervals at every cycle start and end.

    Intervals never overlap, so a lesson matches one row no matter how many plans cover it. All
    cycles have the same length, so the last to start is also the last to end.
    """
    payment_struct = f"struct({', '.join(PAYMENT_ORDER)}, price_per_hour_usd)"
    boundaries = (
        cycles.selectExpr(
            "student_id",
            f"""inline(array(
                struct(cycle_start AS first_date, 1 AS change, {payment_struct} AS started),
                struct(date_add(cycle_end, 1) AS first_date, -1 AS change, NULL AS started)
            ))""",
        )
        .groupBy("student_id", "first_date")
        .agg(F.sum("change").alias("change"), F.max("started").alias("started"))
    )
    student_window = Window.partitionBy("student_id").orderBy("first_date")
    return boundaries.select(
        "student_id",
        "first_date",
        F.date_sub(F.lead("first_date").over(student_window), 1).alias("last_date"),
        F.sum("change").over(student_window).alias("covering_cycles"),
        F.max("started").over(student_window).alias("latest"),
    ).filter("covering_cycles > 0")
