"""Usage, breakage and revenue expressions shared by both fact tables and all reports.

They read a cycle's state on a given day from the columns ``cycle_status``, ``days_elapsed``,
``hours_purchased``, ``price_per_hour_usd`` and ``hundredths`` (hundredths of an hour booked to
date). ``greatest`` and ``least`` skip nulls, so a plan with null ``hours_purchased`` has no
remaining hours and earns commission on all booked hours.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from unspent.functions.numbers import (
    round_to_four_places,
    from_hundredths,
    divide_hundredths,
    round_to_two_places,
)
from unspent.settings import Settings

IS_CLOSED = "cycle_status = 'closed'"
IS_OPEN = "cycle_status = 'open'"
HAS_HOURS = "hours_purchased > 0"

_PLAN_HUNDREDTHS = "hours_purchased * 100"


def booking_state() -> dict[str, Column]:
    """Return booked and remaining hours, plus the fully booked and overbooked flags."""
    return {
        "hours_booked_so_far": from_hundredths("hundredths"),
        "hours_remaining": from_hundredths(
            f"greatest({_PLAN_HUNDREDTHS} - hundredths, 0)"
        ),
        "is_fully_booked": F.expr(f"(hundredths >= {_PLAN_HUNDREDTHS}) IS TRUE"),
        "is_overbooked": F.expr(f"(hundredths > {_PLAN_HUNDREDTHS}) IS TRUE"),
    }


def burn_rate() -> Column:
    """Return the hours booked per elapsed day, or null on day 0."""
    return round_to_four_places(divide_hundredths("hundredths", "days_elapsed"))


def unbooked_usd(booked_hours: str = "hours_booked_so_far") -> Column:
    """Return a plan's breakage in USD, assuming no bookings beyond ``booked_hours``."""
    return round_to_two_places(
        f"greatest(hours_purchased - ({booked_hours}), 0) * price_per_hour_usd"
    )


def commission_usd(settings: Settings, hundredths: str = "hundredths") -> Column:
    """Return the commission on the booked ``hundredths`` of an hour, capped at the plan size."""
    return round_to_two_places(
        f"{_commission_hours_sql(settings, hundredths)} * price_per_hour_usd"
    )


def projected_breakage(
    settings: Settings, *, from_rounded_burn_rate: bool = False
) -> str:
    """Return SQL for unused hours at cycle end at the current burn rate. Undefined on day 0."""
    if from_rounded_burn_rate:
        return f"greatest(hours_purchased - daily_burn_rate * {settings.cycle_days}, 0)"
    projected_hours = divide_hundredths(
        f"hundredths * {settings.cycle_days}", "days_elapsed", to_subtract=True
    )
    return f"greatest(hours_purchased - {projected_hours}, 0)"


def breakage_estimate(
    settings: Settings, *, from_rounded_burn_rate: bool
) -> dict[str, Column]:
    """Return the estimated breakage hours and the estimation method used.

    Requires the :func:`booking_state` columns, ``daily_burn_rate`` and both historical rates. Daily
    snapshots project from their stored four-decimal burn rate; the payment fact uses the exact one.
    """
    projection = projected_breakage(
        settings, from_rounded_burn_rate=from_rounded_burn_rate
    )
    fallback_rate = "coalesce(historical_avg_breakage_rate, overall_avg_breakage_rate)"
    # The first method whose condition holds is used.
    methods = [
        ("actual", IS_CLOSED, "hours_remaining"),
        ("fully_booked_zero", "is_fully_booked", "0"),
        (
            "historical_rate_fallback",
            "days_elapsed = 0",
            f"round(hours_purchased * CAST({fallback_rate} AS DECIMAL(5, 4)), 2)",
        ),
        ("burn_rate_projection", "true", projection),
    ]
    method_cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition, _ in methods
    )
    hours_cases = " ".join(
        f"WHEN {condition} THEN CAST({value} AS DECIMAL(18, 4))"
        for _, condition, value in methods
    )
    return {
        "estimation_method": F.expr(f"CASE {method_cases} END"),
        "breakage_hours": F.expr(f"CASE {hours_cases} END"),
    }


def unrounded_revenue(settings: Settings) -> Column:
    """Return commission plus breakage before rounding. Requires ``breakage_hours``."""
    return F.expr(_revenue_sql(settings))


def revenue(settings: Settings) -> dict[str, Column]:
    """Return breakage, commission and total revenue, each rounded to the cent from its exact value.

    Requires ``breakage_hours``. Overbooked hours were never paid for and earn no revenue.
    """
    return {
        "breakage_usd": round_to_two_places("breakage_hours * price_per_hour_usd"),
        "commission_usd": commission_usd(settings),
        "total_revenue_usd": round_to_two_places(_revenue_sql(settings)),
    }


def split_breakage_by_status() -> dict[str, Column]:
    """Split breakage into actual (closed) and estimated (open) columns so sums never mix them."""
    columns = {"is_estimate": F.expr(IS_OPEN)}
    for measure in ("breakage_hours", "breakage_usd"):
        columns[f"actual_{measure}"] = F.expr(
            f"CASE WHEN {IS_CLOSED} THEN {measure} END"
        )
        columns[f"estimated_{measure}"] = F.expr(
            f"CASE WHEN {IS_OPEN} THEN {measure} END"
        )
    return columns


def _commission_hours_sql(settings: Settings, hundredths: str = "hundredths") -> str:
    paid_hundredths = f"CAST(least({hundredths}, {_PLAN_HUNDREDTHS}) AS DECIMAL(18, 0))"
    return f"{paid_hundredths} * {settings.commission_rate / 100:f}"


def _revenue_sql(settings: Settings) -> str:
    return f"({_commission_hours_sql(settings)} + breakage_hours) * price_per_hour_usd"
