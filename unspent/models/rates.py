"""Historical breakage rates, used as the estimate on a cycle's first day, before usage is known.

A closed cycle's rate is the fraction of its hours left unbooked, and all cycles are weighted equally.
Rates are derived from additive totals per start date and plan size, so an incremental run can reuse
the totals for earlier dates without joining their lessons again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.numbers import round_to_four_places, sum_or_zero
from unspent.operators.lookup import look_up
from unspent.operators.series import calendar_window
from unspent.settings import Settings

_PLAN_RATE_COLUMN = "historical_avg_breakage_rate"
_OVERALL_RATE_COLUMN = "overall_avg_breakage_rate"
_HAS_RATE = "hours_purchased != 0"
_RATE_SUM = "try_divide(CAST(unused_hours AS DECIMAL(38, 22)), hours_purchased)"
_NUM_SALT_BUCKETS = 10_000


def rate_totals(cycles_with_usage: DataFrame) -> DataFrame:
    """Count ``cycles`` and sum ``unused_hours`` per start date and plan size."""
    return cycles_with_usage.groupBy("cycle_start", "cycle_end", "hours_purchased").agg(
        F.expr("count(*) AS cycles"),
        sum_or_zero("hours_remaining").alias("unused_hours"),
    )


def compute_historical_rates(totals: DataFrame, settings: Settings) -> DataFrame:
    """Compute the mean breakage rate of closed cycles per plan size, alongside the overall mean."""
    closed_totals = _get_closed_cycle_totals(totals, settings)
    overall_rate = closed_totals.filter(_HAS_RATE).agg(_mean_rate()).scalar()
    return (
        closed_totals.groupBy(F.expr("hours_purchased AS plan_size"))
        .agg(
            F.expr("sum(cycles) AS closed_cycles"),
            _mean_rate().alias("avg_breakage_rate"),
        )
        .withColumn(_OVERALL_RATE_COLUMN, overall_rate)
    )


def with_rates(
    cycles: DataFrame, totals: DataFrame, settings: Settings, inline_up_to: int = 1000
) -> DataFrame:
    """Add the breakage rate for each cycle's plan size and the overall rate.

    There are normally only a few plan sizes, so their rates are inlined as a map literal. The source
    does not enforce this, so a salted join is used when there are more than ``inline_up_to`` sizes.
    """
    rates = (
        _get_closed_cycle_totals(totals, settings)
        .filter(_HAS_RATE)
        .rollup("hours_purchased")
        .agg(F.expr("sum(cycles) AS cycles"), _mean_rate().alias(_PLAN_RATE_COLUMN))
    )
    # The overall rate sorts first, then the most frequent sizes, which speeds up map lookups.
    top_rates = rates.orderBy(F.desc("cycles"), "hours_purchased").take(
        inline_up_to + 2
    )
    rate_by_size = {size: rate for size, _, rate in top_rates}
    cycles = cycles.withColumn(
        _OVERALL_RATE_COLUMN, round_to_four_places(rate_by_size.pop(None, "NULL"))
    )
    if len(rate_by_size) > inline_up_to:
        salted = cycles.withColumn(
            "_salt", F.pmod(F.xxhash64("payment_id"), _NUM_SALT_BUCKETS)
        )
        return look_up(salted, rates.drop("cycles"), "hours_purchased", ["_salt"]).drop(
            "_salt"
        )
    map_entries = ", ".join(f"{size}L, {rate}" for size, rate in rate_by_size.items())
    plan_rate = (
        f"try_element_at(map({map_entries}), hours_purchased)"
        if rate_by_size
        else "NULL"
    )
    return cycles.withColumn(_PLAN_RATE_COLUMN, round_to_four_places(plan_rate))


def point_in_time_rates(totals: DataFrame, settings: Settings) -> DataFrame:
    """Compute cumulative rates per plan size as of each date on which one of its cycles closed."""
    closed_totals = _get_closed_cycle_totals(totals, settings).filter(_HAS_RATE)

    def with_cumulative_rate(
        df: DataFrame, rate_column: str, partition_by: list[str]
    ) -> DataFrame:
        cumulative_window = calendar_window("cycle_end", partition_by)
        running_totals = {
            name: F.sum(name).over(cumulative_window) for name in ("rate_sum", "cycles")
        }
        return df.withColumns(running_totals).withColumn(
            rate_column, _mean_rate("rate_sum", "cycles")
        )

    daily_totals = closed_totals.groupBy("cycle_end").agg(
        F.sum("rate_sum").alias("rate_sum"), F.sum("cycles").alias("cycles")
    )
    overall_rates = with_cumulative_rate(daily_totals, _OVERALL_RATE_COLUMN, []).drop(
        "rate_sum", "cycles"
    )
    return (
        with_cumulative_rate(closed_totals, "avg_breakage_rate", ["hours_purchased"])
        .join(overall_rates, "cycle_end")
        .selectExpr(
            "cycle_end AS rate_date",
            "hours_purchased AS plan_size",
            "cycles AS cycles_to_date",
            "avg_breakage_rate",
            _OVERALL_RATE_COLUMN,
        )
    )


def _get_closed_cycle_totals(totals: DataFrame, settings: Settings) -> DataFrame:
    closed_totals = totals.filter(F.col("cycle_end") <= settings.as_of)
    return closed_totals.withColumn("rate_sum", F.expr(_RATE_SUM))


def _mean_rate(rate_sum: str = "sum(rate_sum)", cycles: str = "sum(cycles)") -> Column:
    # Rates such as 1/3 are limited to 22 decimal places. Rounding to 18 first removes that error,
    # so a mean that should be exactly half-way still rounds up.
    return round_to_four_places(f"round({rate_sum} / {cycles}, 18)")
