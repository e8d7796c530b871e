"""Reports on renewals, plan transitions, churn and lifetime value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS, IS_CLOSED, unrounded_revenue
from unspent.functions.numbers import sum_or_zero
from unspent.models.cycles import STUDENT_DAY_KEY, with_payment_window_columns
from unspent.operators.markov import solve_discounted_values
from unspent.operators.ordered import next_value
from unspent.settings import Settings
from unspent.sources.scratch import materialise


def compute_renewal_rate_by_usage(cycles: DataFrame) -> DataFrame:
    """Compute the renewal rate by ``student_type`` and plan usage, in 10% bands.

    Requires usage and renewal columns.
    """
    return (
        cycles.filter(f"{HAS_HOURS} AND renewed IS NOT NULL")
        .groupBy(
            "student_type",
            F.expr(
                "CAST(least(hundredths DIV (hours_purchased * 10), 10) AS INT) AS usage_band"
            ),
        )
        .agg(F.expr("count(*) AS cycles"), F.expr("count_if(renewed) AS renewed"))
        .withColumn("renewal_rate", F.expr("renewed / cycles"))
    )


def with_next_plan(cycles: DataFrame) -> DataFrame:
    """Filter to plans with positive hours and add the student's next plan size as ``to_hours``."""
    return with_payment_window_columns(
        cycles.filter(HAS_HOURS), to_hours=next_value(F.col("hours_purchased"))
    )


def compute_plan_transitions(cycles: DataFrame) -> DataFrame:
    """Aggregate plan size transitions for closed cycles, including those with no next plan.

    Requires usage columns and ``to_hours`` from :func:`with_next_plan`.
    """
    transitions = (
        cycles.filter(IS_CLOSED)
        .groupBy(F.col("hours_purchased").alias("from_hours"), "to_hours")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr(
                "avg(CAST(hours_remaining AS DOUBLE) / hours_purchased) AS avg_breakage_rate"
            ),
        )
    )
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_hours"))
    return transitions.select(
        "from_hours",
        "to_hours",
        "moves",
        share.alias("move_share"),
        "avg_breakage_rate",
    )


def compute_lifetime_value(
    settled_cycles: DataFrame, settings: Settings, discount_factor: float = 0.99
) -> DataFrame:
    """Compute expected revenue per student by plan size, over the current and all future cycles.

    Requires renewal columns. Transition probabilities between plan sizes come from observed
    renewals, and future revenue is discounted by ``discount_factor`` per cycle.
    """
    transition_totals = materialise(
        settled_cycles.filter(f"{HAS_HOURS} AND renewed IS NOT NULL")
        .groupBy("hours_purchased", "renewal_hours")
        .agg(
            F.expr("count(*) AS moves"),
            F.sum(unrounded_revenue(settings)).alias("revenue"),
        )
    )
    plan_stats = transition_totals.groupBy("hours_purchased").agg(
        F.expr("sum(moves) AS cycles"),
        F.expr("CAST(sum(revenue) AS DOUBLE) / sum(moves) AS avg_revenue_usd"),
        F.expr("sum(IF(renewal_hours IS NULL, 0, moves)) / sum(moves) AS renewal_rate"),
    )
    transitions = transition_totals.join(plan_stats, "hours_purchased").selectExpr(
        "hours_purchased AS state",
        "renewal_hours AS next_state",
        "moves / cycles AS probability",
    )
    rewards = plan_stats.selectExpr(
        "hours_purchased AS state", "avg_revenue_usd AS reward"
    )
    lifetime_values = solve_discounted_values(rewards, transitions, discount_factor)
    return plan_stats.join(
        lifetime_values.toDF("hours_purchased", "lifetime_value_usd"), "hours_purchased"
    )


def build_subscription_periods(cycles: DataFrame, settings: Settings) -> DataFrame:
    """Group each student's cycles into numbered contiguous periods, with the gap before each."""
    student_window = Window.partitionBy("student_id").orderBy("cycle_start")
    daily_payments = cycles.groupBy(*STUDENT_DAY_KEY, "cycle_end").agg(
        F.expr("count(*) AS payments"),
        sum_or_zero("total_plan_value_usd").alias("plan_value_usd"),
    )
    is_period_start = F.expr("gap IS NULL OR gap > 0")
    is_active = F.expr(f"DATE '{settings.as_of}' BETWEEN spell_start AND spell_end")
    return (
        daily_payments.withColumn("paid_until", F.lag("cycle_end").over(student_window))
        .withColumn("gap", F.expr("datediff(cycle_start, paid_until) - 1"))
        .withColumn(
            "spell_number", F.count_if(is_period_start).over(student_window).cast("int")
        )
        .groupBy("student_id", "spell_number")
        .agg(
            F.expr("min(cycle_start) AS spell_start"),
            F.expr("max(cycle_end) AS spell_end"),
            F.expr("sum(payments) AS payments"),
            sum_or_zero("plan_value_usd").alias("plan_value_usd"),
            F.expr("min_by(gap, cycle_start) AS gap_days_before"),
        )
        .withColumn("is_active", is_active)
    )
