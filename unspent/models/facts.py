"""The two fact tables: the current state of each payment, and daily snapshots over its cycle.

Both are computed row by row from cycles enriched with usage and historical rates. The daily fact
has many times more rows than any input, and those rows are never shuffled, joined or windowed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions import breakage
from unspent.functions.dates import on_or_after
from unspent.functions.numbers import round_to_four_places, from_hundredths
from unspent.settings import Settings

# The cycle columns required to compute all measures.
FORMULA_INPUTS = """
    payment_id cycle_start cycle_end cycle_status days_elapsed days_remaining
    hours_purchased price_per_hour_usd total_plan_value_usd hundredths
""".split()

# The output columns of the two fact tables, in order.
PAYMENT_FACT_COLUMNS = """
    payment_id student_id cycle_start cycle_end cycle_status days_elapsed days_remaining
    hours_purchased price_per_hour_usd total_plan_value_usd student_type cycle_number
    country_code persona acquisition_channel first_subject join_cohort payment_cohort join_date
    lifecycle_stage days_to_first_payment first_payment_cohort total_payments
    hours_booked_so_far hours_remaining lessons_count last_booking_date daily_burn_rate
    is_fully_booked historical_avg_breakage_rate overall_avg_breakage_rate estimation_method
    actual_breakage_hours estimated_breakage_hours breakage_hours
    actual_breakage_usd estimated_breakage_usd breakage_usd
    is_estimate commission_usd total_revenue_usd is_overbooked updated_at
""".split()
DAILY_FACT_COLUMNS = """
    payment_id snapshot_date student_id cycle_start cycle_end cycle_status
    days_elapsed days_remaining hours_purchased price_per_hour_usd
    hours_booked_so_far hours_remaining daily_burn_rate is_fully_booked estimation_method
    student_type cycle_number country_code persona acquisition_channel payment_cohort
    historical_avg_breakage_rate overall_avg_breakage_rate
    actual_breakage_hours actual_breakage_usd estimated_breakage_hours estimated_breakage_usd
    breakage_hours breakage_usd is_estimate commission_usd total_revenue_usd is_overbooked
    total_plan_value_usd updated_at
""".split()


def compute_closed_cycle_actuals(
    cycles_with_usage: DataFrame, settings: Settings
) -> DataFrame:
    """Return closed cycles with actual breakage and revenue. Historical rates are not required."""
    return (
        cycles_with_usage.filter(breakage.IS_CLOSED)
        .withColumn("breakage_hours", round_to_four_places("hours_remaining"))
        .withColumns(breakage.revenue(settings))
    )


def with_payment_revenue(cycles_with_rates: DataFrame, settings: Settings) -> DataFrame:
    """Add breakage and revenue on the as-of date: actual if closed, estimated if open."""
    return _with_valuation(cycles_with_rates, settings, from_rounded_burn_rate=False)


def cycle_days(
    cycles_with_usage: DataFrame, settings: Settings, since: date = date.min
) -> DataFrame:
    """Explode cycles to one row per ``snapshot_date``, from ``since`` or day 0 through the as-of date.

    Status, progress and usage are replaced by their end-of-day values. Rows before ``since`` are
    never generated, but lessons on those days still count towards cumulative usage.
    """
    started_cycles = cycles_with_usage.filter(F.col("cycle_start") <= settings.as_of)
    first_day = "0"
    if since > date.min:
        started_cycles = started_cycles.filter(
            f"{on_or_after('cycle_end', since)} AND {since <= settings.as_of}"
        )
        first_day = f"greatest(datediff(DATE '{since}', cycle_start), 0)"
    snapshot_columns = {
        "snapshot_date": F.expr("date_add(cycle_start, _day)"),
        "cycle_status": F.expr(f"IF(_day = {settings.last_day}, 'closed', 'open')"),
        "days_elapsed": F.expr("_day"),
        "days_remaining": F.expr(f"{settings.last_day} - _day"),
        "hundredths": F.expr("hundredths_by_day[_day]"),
        "hours_booked_today": from_hundredths(
            "hundredths_by_day[_day] - coalesce(get(hundredths_by_day, _day - 1), 0)"
        ),
    }
    return (
        started_cycles.withColumn(
            "_day", F.expr(f"explode(sequence({first_day}, days_elapsed))")
        )
        .withColumns(snapshot_columns)
        .withColumns(breakage.booking_state())
        .drop("_day")
    )


def with_daily_revenue(
    snapshots_with_rates: DataFrame, settings: Settings
) -> DataFrame:
    """Add breakage and revenue to :func:`cycle_days`: actual on the last day, else estimated."""
    return _with_valuation(snapshots_with_rates, settings, from_rounded_burn_rate=True)


def build_payment_fact(enriched_cycles: DataFrame, settings: Settings) -> DataFrame:
    """Build ``fct_payments`` from payment cycles enriched with usage and rates."""
    return _select_output_columns(
        with_payment_revenue(enriched_cycles, settings), PAYMENT_FACT_COLUMNS
    )


def build_daily_fact(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Build ``fct_breakage_daily`` from the :func:`cycle_days` of cycles with usage and rates."""
    daily_fact = _select_output_columns(
        with_daily_revenue(snapshots, settings), DAILY_FACT_COLUMNS
    )
    return daily_fact.withColumn("run_date", F.lit(settings.as_of))


def _with_valuation(
    df: DataFrame, settings: Settings, *, from_rounded_burn_rate: bool
) -> DataFrame:
    estimate_columns = breakage.breakage_estimate(
        settings, from_rounded_burn_rate=from_rounded_burn_rate
    )
    return (
        df.withColumn("daily_burn_rate", breakage.burn_rate())
        .withColumns(estimate_columns)
        .withColumns(breakage.revenue(settings))
        .withColumns(breakage.split_breakage_by_status())
    )


def _select_output_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumn("updated_at", F.current_timestamp()).selectExpr(*columns)
