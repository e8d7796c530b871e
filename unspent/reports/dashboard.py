"""Datasets for the breakage dashboard, computed from the payment and daily fact tables.

Snapshot breakage is semi-additive: it can be summed across payments for one date, but never
across dates for one payment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import IS_CLOSED, IS_OPEN
from unspent.functions.numbers import mean, percent, sum_or_zero
from unspent.operators.series import calendar_window, fill_days
from unspent.settings import Settings

CYCLE_BUCKET = "least(cycle_number, 4) AS cycle_bucket"


def compute_headline_metrics(payments: DataFrame) -> DataFrame:
    """Return one row with total, actual and estimated breakage, commission and revenue."""
    return payments.agg(
        sum_or_zero("breakage_usd").alias("total_breakage_usd"),
        sum_or_zero("actual_breakage_usd").alias("actual_breakage_usd"),
        sum_or_zero("estimated_breakage_usd").alias("estimated_breakage_usd"),
        F.expr(f"count_if({IS_CLOSED}) AS closed_cycles"),
        F.expr(f"count_if({IS_OPEN}) AS open_cycles"),
        _breakage_rate(),
        sum_or_zero("commission_usd").alias("commission_usd"),
        sum_or_zero("total_revenue_usd").alias("total_revenue_usd"),
    )


def compute_daily_realised_breakage(
    payments: DataFrame, settings: Settings
) -> DataFrame:
    """Compute realised breakage per reporting date and its 7-day rolling mean in whole dollars."""
    daily_totals = (
        payments.filter(IS_CLOSED)
        .filter(F.col("cycle_end") >= settings.report_start)
        .groupBy(F.col("cycle_end").alias("close_date"))
        .agg(
            F.expr("count(*) AS closed_cycles"),
            sum_or_zero("breakage_usd").alias("realised_usd"),
        )
    )
    rolling_window = calendar_window("close_date").rowsBetween(-6, 0)
    return fill_days(
        daily_totals, "close_date", settings.report_start, settings.as_of
    ).withColumn(
        "rolling_7_usd",
        F.round(F.avg("realised_usd").over(rolling_window)).cast("bigint"),
    )


def outstanding_daily(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Count open cycles and sum their estimated breakage as of each reporting date."""
    return compute_outstanding_from_summary(
        snapshots.withColumn("payments", F.lit(1)), settings
    )


def compute_outstanding_from_summary(
    summary: DataFrame, settings: Settings
) -> DataFrame:
    """Compute daily outstanding breakage from the output of :func:`build_daily_summary`.

    The result matches :func:`outstanding_daily`.
    """
    daily_totals = (
        summary.filter(IS_OPEN)
        .filter(F.col("snapshot_date") >= settings.report_start)
        .groupBy("snapshot_date")
        .agg(
            F.expr("sum(payments) AS open_cycles"),
            sum_or_zero("breakage_usd").alias("estimated_usd"),
        )
    )
    return fill_days(
        daily_totals, "snapshot_date", settings.report_start, settings.as_of
    )


def compute_convergence(snapshots: DataFrame) -> DataFrame:
    """Compute mean breakage by cycle day to show how estimates converge to actuals."""
    return snapshots.groupBy("days_elapsed").agg(
        F.expr("count(*) AS snapshots"),
        mean("breakage_usd").alias("avg_breakage_usd"),
        F.bool_or("is_estimate").alias("is_estimate"),
    )


def by_plan(payments: DataFrame) -> DataFrame:
    """Compute mean booked and unused hours per plan size for closed cycles."""
    return (
        payments.filter(IS_CLOSED)
        .groupBy("hours_purchased")
        .agg(
            F.expr("count(*) AS closed_cycles"),
            mean("least(hours_booked_so_far, hours_purchased)").alias(
                "avg_booked_hours"
            ),
            mean("breakage_hours").alias("avg_breakage_hours"),
        )
    )


def summarise_by_segment(payments: DataFrame, segment: Column | str) -> DataFrame:
    """Compute breakage as a percentage of plan value per segment for closed cycles."""
    return (
        payments.filter(IS_CLOSED)
        .groupBy(segment)
        .agg(
            F.expr("count(*) AS closed_cycles"),
            sum_or_zero("breakage_usd").alias("breakage_usd"),
            sum_or_zero("total_plan_value_usd").alias("plan_value_usd"),
            _breakage_rate(),
        )
    )


def summarise_by_cycle_number(payments: DataFrame) -> DataFrame:
    """Apply :func:`summarise_by_segment` to cycle number buckets 1, 2, 3 and 4+."""
    return summarise_by_segment(payments, F.expr(CYCLE_BUCKET))


def build_dashboard_datasets(
    payments: DataFrame, snapshots: DataFrame, summary: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Build all dashboard datasets, keyed by name."""
    return {
        "headline": compute_headline_metrics(payments),
        "realised_daily": compute_daily_realised_breakage(payments, settings),
        "outstanding_daily": compute_outstanding_from_summary(summary, settings),
        "convergence": compute_convergence(snapshots),
        "by_plan": by_plan(payments),
        "by_student_type": summarise_by_segment(payments, "student_type"),
        "by_cycle_number": summarise_by_cycle_number(payments),
        "by_persona": summarise_by_segment(payments, "persona"),
    }


def build_daily_summary(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots by date, status and plan size into a small table for ad hoc analysis."""
    return snapshots.groupBy("snapshot_date", "cycle_status", "hours_purchased").agg(
        F.expr("count(*) AS payments"),
        sum_or_zero("hours_booked_so_far").alias("hours_booked"),
        sum_or_zero("breakage_usd").alias("breakage_usd"),
        sum_or_zero("total_plan_value_usd").alias("plan_value_usd"),
    )


def _breakage_rate() -> Column:
    return percent("sum(breakage_usd)", "sum(total_plan_value_usd)").alias(
        "breakage_rate_pct"
    )
