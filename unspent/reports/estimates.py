"""Accuracy of breakage estimates, measured against cycles that have since closed.

Inputs are cycles with usage columns. Only plans with a positive number of hours are included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS, IS_CLOSED, IS_OPEN, unbooked_usd
from unspent.functions.numbers import round_to_four_places, from_hundredths
from unspent.operators.lookup import broadcast_if_small
from unspent.settings import Settings
from unspent.sources.scratch import materialise

# Z-score for a two-sided 95% interval of a normal distribution.
_Z_95 = 1.96

# Hours are in hundredths here, so that each estimate is a single division of exact integers.
_RATE_ESTIMATE = "IF(booked >= plan, 0, mean_final)"


def compute_accuracy(daily_estimates: DataFrame, settings: Settings) -> DataFrame:
    """Compute the bias and mean absolute error of daily estimates by cycle day and method."""
    error = F.col("breakage_usd") - unbooked_usd("finally_booked")
    return (
        daily_estimates.filter(
            f"{IS_OPEN} AND {HAS_HOURS} AND cycle_end <= DATE '{settings.as_of}'"
        )
        .withColumn(
            "finally_booked", from_hundredths(f"hundredths_by_day[{settings.last_day}]")
        )
        .withColumn("error", error.cast("double"))
        .groupBy("days_elapsed", F.col("estimation_method").alias("method"))
        .agg(
            F.expr("count(*) AS snapshots"),
            F.expr("avg(error) AS mean_error_usd"),
            F.expr("avg(abs(error)) AS mean_abs_error_usd"),
        )
    )


def backtest_fallback(cycles_with_usage: DataFrame, settings: Settings) -> DataFrame:
    """Compare the plan-average and burn-rate estimate errors for each day after the first."""

    def build_mae_usd_sql(estimate_sql: str) -> str:
        return f"avg(abs({estimate_sql} - final) * price) / 100"

    return (
        _explode_closed_cycle_days(
            _with_mean_final_breakage(cycles_with_usage), settings
        )
        .filter("day > 0")
        .groupBy(F.col("day").alias("days_elapsed"))
        .agg(
            F.expr("count(*) AS cycles"),
            F.expr(
                f"{build_mae_usd_sql(_burn_rate_estimate_sql(settings))} AS burn_error_usd"
            ),
            F.expr(f"{build_mae_usd_sql(_RATE_ESTIMATE)} AS rate_error_usd"),
        )
        .withColumn(
            "better", F.expr("IF(rate_error_usd < burn_error_usd, 'rate', 'burn')")
        )
    )


def compute_prediction_intervals(
    cycles_with_usage: DataFrame, settings: Settings
) -> DataFrame:
    """Compute 95% prediction intervals for open cycles from past errors by plan size and day."""
    estimate_sql = f"IF(day = 0, {_RATE_ESTIMATE}, {_burn_rate_estimate_sql(settings)})"
    cycles = _with_mean_final_breakage(cycles_with_usage)
    error_stddevs = (
        _explode_closed_cycle_days(cycles, settings)
        .groupBy("plan", "day")
        .agg(F.expr(f"stddev_samp(final - {estimate_sql}) AS spread"))
    )
    open_cycles = (
        cycles.filter(f"{IS_OPEN} AND days_elapsed >= 0")
        .selectExpr(
            "*", "days_elapsed AS day", "hundredths_by_day[days_elapsed] AS booked"
        )
        .join(broadcast_if_small(error_stddevs), ["plan", "day"], "left")
    )
    metric_exprs = {"estimate_hours": estimate_sql, "error_sd": "spread"}
    for name, sign in (("low_hours", "-"), ("high_hours", "+")):
        clipped_bound_sql = (
            f"least(greatest({estimate_sql} {sign} {_Z_95} * spread, 0), plan)"
        )
        metric_exprs[name] = (
            f"CASE WHEN spread IS NOT NULL THEN {clipped_bound_sql} END"
        )
    return open_cycles.select(
        "payment_id",
        "days_elapsed",
        *[
            round_to_four_places(
                f"CAST({hundredths_sql} AS DECIMAL(18, 2)) * 0.01"
            ).alias(name)
            for name, hundredths_sql in metric_exprs.items()
        ],
    )


def _burn_rate_estimate_sql(settings: Settings) -> str:
    return f"greatest(plan * day - booked * {settings.cycle_days}, 0) / day"


def _with_mean_final_breakage(cycles_with_usage: DataFrame) -> DataFrame:
    """Add ``plan`` size, ``final`` breakage and its mean over closed cycles of the same size."""
    cycles = materialise(
        cycles_with_usage.filter(HAS_HOURS).selectExpr(
            "payment_id",
            "cycle_status",
            "days_elapsed",
            "hundredths_by_day",
            "hours_purchased * 100 AS plan",
            "greatest(hours_purchased * 100 - hundredths, 0) AS final",
            "CAST(price_per_hour_usd AS DOUBLE) AS price",
        )
    )
    plan_means = (
        cycles.filter(IS_CLOSED).groupBy("plan").agg(F.expr("avg(final) AS mean_final"))
    )
    return cycles.join(broadcast_if_small(plan_means), "plan", "left")


def _explode_closed_cycle_days(cycles: DataFrame, settings: Settings) -> DataFrame:
    """Explode closed cycles into one row per open ``day``, with cumulative ``booked`` hours."""
    return cycles.filter(IS_CLOSED).selectExpr(
        "*",
        f"posexplode(slice(hundredths_by_day, 1, {settings.last_day})) AS (day, booked)",
    )
