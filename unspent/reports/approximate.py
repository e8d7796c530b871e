"""Approximate metrics that use fixed-size sketches and samples to avoid a full shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS, IS_CLOSED
from unspent.models.cycles import STUDENT_HOUR_KEY
from unspent.models.usage import cycle_usage, lesson_days, with_usage
from unspent.operators.lookup import broadcast_if_small
from unspent.operators.ranking import top_per_group
from unspent.operators.series import fill_days
from unspent.settings import Settings

# A theta sketch counts exactly up to 2^14 students and has a standard error of 0.8% above that.
# Unlike HyperLogLog, it gives the same estimate regardless of row order.
_SKETCH_BITS = 14
_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
_TRAILING_DAYS = 28


def estimate_active_students(lessons: DataFrame, settings: Settings) -> DataFrame:
    """Estimate daily and trailing 28-day distinct students with a lesson, per reporting date."""
    lookback_start = settings.days_ago(settings.report_days + _TRAILING_DAYS - 1)
    daily_sketches = (
        lessons.filter(F.col("booking_date").between(lookback_start, settings.as_of))
        .groupBy("booking_date")
        .agg(F.expr("count(*) AS lessons"), _student_sketch())
    )
    active_counts = (
        daily_sketches.withColumn(
            "age", F.expr(f"explode(sequence(0, {_TRAILING_DAYS - 1}))")
        )
        .groupBy(F.expr("date_add(booking_date, age) AS activity_date"))
        .agg(
            F.expr("sum(IF(age = 0, lessons, 0)) AS lessons"),
            _estimate_distinct_students("IF(age = 0, students, NULL)").alias(
                "active_1d"
            ),
            _estimate_distinct_students("students").alias("active_28d"),
        )
    )
    return fill_days(
        active_counts, "activity_date", settings.report_start, settings.as_of
    )


def estimate_paying_students(cycles: DataFrame) -> DataFrame:
    """Count payments and estimate distinct payers over a cube of month and plan size."""
    group_cols = ["payment_month", "hours_purchased"]
    group_level_sql = (
        "array('month_plan', 'month', 'plan', 'total')[grouping_id()] AS group_level"
    )
    return (
        cycles.withColumnRenamed("payment_cohort", "payment_month")
        .groupBy(*group_cols)
        .agg(F.expr("count(*) AS payments"), _student_sketch())
        .cube(*group_cols)
        .agg(
            F.expr(group_level_sql),
            F.sum("payments").alias("payments"),
            _estimate_distinct_students("students").alias("paying_students"),
        )
        .select("group_level", *group_cols, "payments", "paying_students")
    )


def estimate_breakage_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate quantiles of actual breakage per plan size, each within 0.01% of the true rank."""
    probabilities_sql = ", ".join(map(str, _QUANTILES.values()))
    return (
        payments.filter(IS_CLOSED)
        .groupBy("hours_purchased")
        .agg(
            F.expr("count(*) AS closed_cycles"),
            F.expr(
                f"percentile_approx(breakage_usd, array({probabilities_sql}), 10000) AS quantiles"
            ),
        )
        .withColumns(
            {name: F.expr(f"quantiles[{i}]") for i, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def stratified_sample(
    cycles: DataFrame, per_plan: int = 100, seed: int = 0
) -> DataFrame:
    """Randomly sample closed cycles per plan size and add each row's sampling ``weight``.

    Rows are ranked by a hash of the payment ID, so the sample is deterministic regardless of row
    order or partitioning.
    """
    eligible = cycles.filter(f"{IS_CLOSED} AND {HAS_HOURS}")
    order_by = [F.xxhash64("payment_id", F.lit(seed)), "payment_id"]
    sample = top_per_group(
        eligible, ["hours_purchased"], order_by, per_plan, "draw"
    ).drop("draw")
    weights = eligible.groupBy("hours_purchased").agg(
        F.expr(f"count(*) / least(count(*), {per_plan}) AS weight")
    )
    return sample.join(weights, "hours_purchased")


def build_audit_sheet(
    sample: DataFrame, lessons: DataFrame, settings: Settings
) -> DataFrame:
    """Compute booked and breakage hours for a :func:`stratified_sample`.

    Only the sampled students' lessons are shuffled.
    """
    sampled_cycles = broadcast_if_small(
        sample.select(
            "payment_id", *STUDENT_HOUR_KEY, "cycle_end", "hours_purchased", "weight"
        )
    )
    daily_lessons = lesson_days(lessons.join(sampled_cycles, "student_id", "left_semi"))
    return with_usage(
        sampled_cycles, cycle_usage(sampled_cycles, daily_lessons, settings), settings
    ).selectExpr(
        "payment_id",
        "hours_purchased",
        "hours_booked_so_far AS hours_booked",
        "hours_remaining AS breakage_hours",
        "weight",
    )


def _student_sketch() -> Column:
    return F.expr(f"theta_sketch_agg(student_id, {_SKETCH_BITS}) AS students")


def _estimate_distinct_students(sketch_sql: str) -> Column:
    return F.expr(
        f"theta_sketch_estimate(theta_union_agg({sketch_sql}, {_SKETCH_BITS}))"
    )
