"""Schema checks on individual columns and keys."""

from collections.abc import Iterable

from unspent.models.students import LIFECYCLE_STAGES
from unspent.quality.checks import Check

# Accepted values, as defined by the business.
PLAN_SIZES = (4, 6, 8, 10, 12, 16, 20)
CYCLE_STATUSES = ("open", "closed")
STUDENT_TYPES = ("new", "returning")
ESTIMATION_METHODS = (
    "actual",
    "fully_booked_zero",
    "historical_rate_fallback",
    "burn_rate_projection",
)


def satisfies(column: str, check_name: str, condition: str) -> Check:
    """Build a check that counts rows where ``<column> <condition>`` is false. Null results pass."""
    failure_condition = f"NOT ({column} {condition})"
    return Check.of_rows(
        column, check_name, failure_condition, tested=(column,), found=column
    )


def not_null(*columns: str) -> list[Check]:
    """Build one check per column that counts its nulls."""
    return [satisfies(column, "not_null", "IS NOT NULL") for column in columns]


def accepted_values(column: str, values: Iterable[int | str]) -> Check:
    """Build a check that counts rows whose value is not in ``values``."""
    return satisfies(column, "accepted_values", f"IN ({', '.join(map(repr, values))})")


def unique(column: str) -> Check:
    """Build a check that counts the values that have duplicates."""
    return Check(
        column, "unique", f"IF(count({column}) > 1, 1, 0)", (column,), tested=(column,)
    )


def unique_per_day(key: str, date_column: str) -> Check:
    """Build a check that counts duplicate rows by key and date.

    Each key's dates are aggregated into 64-day bitmaps before the shuffle, so about one row per
    key is shuffled instead of the whole daily table.
    """
    date_bitmap = f"bit_or(shiftleft(1L, unix_date({date_column}) & 63))"
    duplicate_count = f"count({date_column}) - bit_count({date_bitmap})"
    group_keys = key, f"shiftright(unix_date({date_column}), 6)"
    return Check(
        f"{key},{date_column}",
        "unique",
        duplicate_count,
        group_keys,
        tested=(key, date_column),
    )


def get_row_id_column(model: str) -> str:
    """Return the model's ID column, taken from its uniqueness check."""
    return next(
        check.tested[0]
        for check in SCHEMA_CHECKS[model]
        if check.check_name == "unique"
    )


SCHEMA_CHECKS = {
    "stg_students": [unique("student_id"), *not_null("student_id", "join_ts")],
    "stg_payments": [
        unique("payment_id"),
        *not_null("payment_id", "student_id", "payment_ts", "payment_date"),
        *not_null("hours_purchased", "price_per_hour_usd"),
        satisfies(
            "hours_purchased",
            "in_range",
            f"BETWEEN {min(PLAN_SIZES)} AND {max(PLAN_SIZES)}",
        ),
        satisfies("price_per_hour_usd", "positive", "> 0"),
    ],
    "stg_lessons": [
        unique("lesson_id"),
        *not_null("lesson_id", "student_id", "booking_date", "hours_booked"),
        satisfies("hours_booked", "positive", "> 0"),
    ],
    "payment_cycles": [
        unique("payment_id"),
        *not_null("payment_id", "days_elapsed", "days_remaining"),
        accepted_values("hours_purchased", PLAN_SIZES),
        accepted_values("cycle_status", CYCLE_STATUSES),
        satisfies("days_elapsed", "non_negative", ">= 0"),
        satisfies("days_remaining", "non_negative", ">= 0"),
    ],
    "dim_students": [
        unique("student_id"),
        *not_null("student_id", "join_date", "lifecycle_stage"),
        accepted_values("lifecycle_stage", LIFECYCLE_STAGES),
    ],
    "fct_payments": [
        unique("payment_id"),
        *not_null("payment_id", "breakage_usd", "is_estimate"),
        accepted_values("cycle_status", CYCLE_STATUSES),
        accepted_values("hours_purchased", PLAN_SIZES),
        accepted_values("student_type", STUDENT_TYPES),
        accepted_values("estimation_method", ESTIMATION_METHODS),
    ],
    "fct_breakage_daily": [
        unique_per_day("payment_id", "snapshot_date"),
        *not_null("payment_id", "snapshot_date", "breakage_usd", "is_estimate"),
        accepted_values("cycle_status", CYCLE_STATUSES),
        accepted_values("estimation_method", ESTIMATION_METHODS),
    ],
}
