"""Reports on student booking behaviour and candidates for booking reminders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS, IS_CLOSED, projected_breakage
from unspent.functions.numbers import (
    round_to_four_places,
    from_hundredths,
    round_to_two_places,
)
from unspent.operators.ranking import top_per_group
from unspent.settings import Settings


def compute_burn_curve(cycles_with_usage: DataFrame) -> DataFrame:
    """Compute cumulative usage of closed cycles by plan size, ``student_type`` and cycle day."""
    return (
        cycles_with_usage.filter(f"{IS_CLOSED} AND {HAS_HOURS}")
        .selectExpr(
            "hours_purchased",
            "student_type",
            "posexplode(hundredths_by_day) AS (days_elapsed, booked)",
        )
        .groupBy("hours_purchased", "student_type", "days_elapsed")
        .agg(
            F.expr("count(*) AS cycles"),
            F.expr("avg(least(booked / (hours_purchased * 100), 1)) AS avg_used_share"),
            F.expr("count_if(booked = 0) AS not_started"),
            F.expr("count_if(booked >= hours_purchased * 100) AS fully_booked"),
        )
    )


def compute_lesson_frequency(lesson_days: DataFrame, settings: Settings) -> DataFrame:
    """Compute each student's lesson totals and the gaps between their active days."""
    student_window = Window.partitionBy("student_id").orderBy("booking_date")
    return (
        lesson_days.filter(F.col("booking_date") <= settings.as_of)
        .withColumn(
            "gap",
            F.datediff("booking_date", F.lag("booking_date").over(student_window)),
        )
        .groupBy("student_id")
        .agg(
            F.expr("sum(lessons) AS lessons"),
            from_hundredths("sum(hundredths)").alias("hours_booked"),
            F.expr("count(*) AS active_days"),
            F.expr("median(gap) AS median_gap_days"),
            F.expr("max(gap) AS longest_gap_days"),
            F.expr(
                f"datediff(DATE '{settings.as_of}', max(booking_date)) AS days_since_last"
            ),
        )
    )


def build_nudge_list(
    cycles_with_usage: DataFrame,
    settings: Settings,
    per_persona: int = 100,
    min_days_remaining: int = 7,
) -> DataFrame:
    """Return the open cycles with the most value at risk and time left to book, per ``persona``.

    A cycle is eligible from its second day, once it has a burn rate to project from.
    """
    at_risk = (
        cycles_with_usage.filter(
            f"{HAS_HOURS} AND days_elapsed > 0 AND days_remaining >= {min_days_remaining}"
        )
        .withColumn("at_risk_hours", round_to_four_places(projected_breakage(settings)))
        .withColumn(
            "at_risk_usd", round_to_two_places("at_risk_hours * price_per_hour_usd")
        )
        .filter("at_risk_usd > 0")
    )
    order_by = [F.desc("at_risk_usd"), "payment_id"]
    return top_per_group(
        at_risk, ["persona"], order_by, per_persona, "risk_rank"
    ).select(
        "payment_id",
        "student_id",
        "persona",
        "risk_rank",
        "days_remaining",
        "at_risk_hours",
        "at_risk_usd",
    )
