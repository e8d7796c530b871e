"""Student models: the dimension table, current attributes and attribute history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.models.staging import get_latest_updates
from unspent.operators.ordered import (
    next_value,
    previous_value,
    scan_in_order,
    preceding_sum,
)
from unspent.operators.ranking import first_per_group
from unspent.sources.raw import STUDENT_ATTRIBUTES
from unspent.sources.scratch import materialise

# Minimum number of payments for each lifecycle stage.
LIFECYCLE_STAGES = {
    "never_paid": 0,
    "single_cycle": 1,
    "early_lifecycle": 2,
    "established": 4,
}


def lifecycle_columns() -> dict[str, Column]:
    """Return cohort and lifecycle columns, all null for unknown students (null ``join_date``).

    Requires ``first_payment_date`` and ``total_payments``, which are null if the student never paid.
    """
    when_clauses = " ".join(
        f"WHEN coalesce(total_payments, 0) >= {min_payments} THEN '{stage}'"
        for stage, min_payments in reversed(LIFECYCLE_STAGES.items())
    )
    columns = {
        "join_cohort": "trunc(join_date, 'month')",
        "first_payment_cohort": "trunc(first_payment_date, 'month')",
        "first_payment_date": "first_payment_date",
        "total_payments": "total_payments",
        "days_to_first_payment": "datediff(first_payment_date, join_date)",
        "lifecycle_stage": f"CASE {when_clauses} END",
    }
    return {
        name: F.expr(f"IF(join_date IS NULL, NULL, {sql})")
        for name, sql in columns.items()
    }


def build_student_dimension(students: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per student, enriched with :func:`lifecycle_columns`."""
    payment_stats = payments.groupBy("student_id").agg(
        F.expr("min(payment_date) AS first_payment_date"),
        F.expr("count(*) AS total_payments"),
    )
    derived_columns = [
        column.alias(name) for name, column in lifecycle_columns().items()
    ]
    return students.join(payment_stats, "student_id", "left").select(
        *students.columns, *derived_columns
    )


def get_current_attributes(students: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each known student's attributes after their latest update, which overwrites all four."""
    attributes = F.struct(*STUDENT_ATTRIBUTES)
    latest_updates = get_latest_updates(updates).select(
        "student_id", attributes.alias("edited")
    )
    return (
        students.join(latest_updates, "student_id", "left")
        .select("student_id", F.coalesce("edited", attributes).alias("attributes"))
        .select("student_id", "attributes.*")
    )


def build_attribute_history(students: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of known students' attributes, ignoring no-op updates.

    Version 1 is the registration record and has no start bound. ``valid_to`` is exclusive.
    """
    versions = scan_in_order(
        materialise(_get_attribute_changes(students, updates)),
        "student_id",
        "valid_from",
        earlier_versions=preceding_sum(F.lit(1)),
        next_version=next_value(F.struct("valid_from")),
    )
    return versions.selectExpr(
        "student_id",
        "CAST(earlier_versions + 1 AS INT) AS version",
        "attributes.*",
        "valid_from",
        "next_version.valid_from AS valid_to",
        "next_version IS NULL AS is_current",
    )


def _get_attribute_changes(students: DataFrame, updates: DataFrame) -> DataFrame:
    """Return registrations, plus the updates that change a registered student's attributes."""
    attributes = F.struct(*STUDENT_ATTRIBUTES).alias("attributes")
    deduped_updates = first_per_group(
        updates, ["student_id", "updated_ts"], [F.desc("update_id")]
    )
    updated_states = deduped_updates.select(
        "student_id", attributes, F.col("updated_ts").alias("valid_from")
    )
    states = updated_states.unionByName(
        students.select("student_id", attributes), allowMissingColumns=True
    )
    states_with_previous = scan_in_order(
        states,
        "student_id",
        "valid_from",
        replaced=previous_value(F.col("attributes")),
        registrations=preceding_sum(F.expr("IF(valid_from IS NULL, 1, 0)")),
    )
    return states_with_previous.filter(
        "valid_from IS NULL OR (registrations > 0 AND attributes IS DISTINCT FROM replaced)"
    ).drop("replaced", "registrations")
