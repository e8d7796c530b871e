"""Staging drops invalid raw rows and normalises the rest. Deduplication is a separate step.

Duplicates remain until a model needs a unique key. Staged rows keep their ingestion columns, which
determine the row to retain for each id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.numbers import round_to_two_places
from unspent.operators.ranking import first_per_group
from unspent.sources.raw import STUDENT_ATTRIBUTES

# Conditions a raw row must satisfy to be staged, keyed by table and rejection reason.
VALIDATION_RULES = {
    "raw_students": {
        "missing_id": "student_id IS NOT NULL",
        "missing_time": "join_ts IS NOT NULL",
    },
    "raw_payments": {
        "missing_id": "payment_id IS NOT NULL",
        "missing_student": "student_id IS NOT NULL",
        "missing_time": "payment_ts IS NOT NULL",
        "missing_amount": "price_per_hour_usd IS NOT NULL",
        "non_positive_amount": "price_per_hour_usd > 0",
    },
    "raw_lessons": {
        "missing_id": "lesson_id IS NOT NULL",
        "missing_student": "student_id IS NOT NULL",
        "missing_time": "booking_ts IS NOT NULL",
        "missing_amount": "hours_booked IS NOT NULL",
        "non_positive_amount": "hours_booked > 0",
    },
    "raw_student_updates": {
        "missing_id": "update_id IS NOT NULL",
        "missing_student": "student_id IS NOT NULL",
        "missing_time": "updated_ts IS NOT NULL",
    },
}

# Only rows loaded from CSV files have a source_line.
INGESTION_COLUMNS = ("load_date", "source_line")

PAYMENT_VALUE_COLUMNS = (
    "student_id",
    "payment_ts",
    "hours_purchased",
    "price_per_hour_usd",
)

_NORMALISED_ATTRIBUTES = [
    f"lower(trim({name})) AS {name}" for name in STUDENT_ATTRIBUTES
]


def stage_students(raw_df: DataFrame) -> DataFrame:
    """Return valid students with their join date and trimmed, lower-case attributes."""
    return _filter_valid_rows(raw_df, "raw_students").selectExpr(
        "student_id",
        "join_ts",
        "date(join_ts) AS join_date",
        *_NORMALISED_ATTRIBUTES,
        *_get_ingestion_columns(raw_df),
    )


def stage_payments(raw_df: DataFrame) -> DataFrame:
    """Return valid payments with date and value. Unexpected plan sizes are left to quality checks."""
    valid_payments = _filter_valid_rows(raw_df, "raw_payments").withColumnRenamed(
        "hours", "hours_purchased"
    )
    return _with_date_and_value(valid_payments).selectExpr(
        "payment_id",
        "student_id",
        "payment_ts",
        "payment_date",
        "hours_purchased",
        "price_per_hour_usd",
        "total_plan_value_usd",
        *_get_ingestion_columns(raw_df),
    )


def stage_lessons(raw_df: DataFrame) -> DataFrame:
    """Return valid lessons with their booking date."""
    return _filter_valid_rows(raw_df, "raw_lessons").selectExpr(
        "lesson_id",
        "student_id",
        "booking_ts",
        "date(booking_ts) AS booking_date",
        "hours_booked",
        *_get_ingestion_columns(raw_df),
    )


def stage_student_updates(raw_df: DataFrame) -> DataFrame:
    """Return valid profile updates, with attributes normalised as in :func:`stage_students`."""
    return _filter_valid_rows(raw_df, "raw_student_updates").selectExpr(
        "student_id", "update_id", "updated_ts", *_NORMALISED_ATTRIBUTES
    )


def deduplicate_students(staged_df: DataFrame) -> DataFrame:
    """Keep the last ingested row per student, since a resent profile is a correction."""
    newest_first = map(F.desc, _get_ingestion_columns(staged_df))
    tiebreakers = map(F.asc_nulls_last, ["join_ts", *STUDENT_ATTRIBUTES])
    return first_per_group(
        staged_df, ["student_id"], [*newest_first, *tiebreakers]
    ).drop(*INGESTION_COLUMNS)


def deduplicate_payments(staged_df: DataFrame) -> DataFrame:
    """Keep the first ingested row per payment, so a resend never changes reported amounts."""
    order_by = [
        F.asc_nulls_last(name)
        for name in (*_get_ingestion_columns(staged_df), *PAYMENT_VALUE_COLUMNS)
    ]
    # Recompute the date and value after deduplication to keep them out of the shuffle.
    return _with_date_and_value(first_per_group(staged_df, ["payment_id"], order_by))


def get_latest_updates(staged_df: DataFrame) -> DataFrame:
    """Return the latest update per student by event time, regardless of ingestion order."""
    return first_per_group(
        staged_df, ["student_id"], [F.desc("updated_ts"), F.desc("update_id")]
    )


def plan_value_columns() -> dict[str, Column]:
    """Return the column expression for a payment's total plan value, keyed by column name."""
    return {
        "total_plan_value_usd": round_to_two_places(
            "hours_purchased * price_per_hour_usd"
        )
    }


def _filter_valid_rows(raw_df: DataFrame, table: str) -> DataFrame:
    return raw_df.filter(" AND ".join(VALIDATION_RULES[table].values()))


def _with_date_and_value(payments: DataFrame) -> DataFrame:
    return payments.withColumns(
        {"payment_date": F.expr("date(payment_ts)")} | plan_value_columns()
    )


def _get_ingestion_columns(df: DataFrame) -> list[str]:
    return [name for name in INGESTION_COLUMNS if name in df.columns]
