"""Payment cycles: each payment's validity period and position in the student's payment history.

Columns that depend on a student's other payments are computed per student and payment hour, then
joined back on that key. This avoids skew: a shared account with a huge number of payments is spread
over thousands of tasks instead of one. It also lets all of these joins reuse a single shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.dates import on_or_after
from unspent.operators.lookup import look_up
from unspent.operators.ordered import (
    Scan,
    full_partition_frame,
    preceding_rows_frame,
    scan_in_order,
)
from unspent.settings import Settings

STUDENT_DAY_KEY = ["student_id", "cycle_start"]
STUDENT_HOUR_KEY = [*STUDENT_DAY_KEY, "payment_hour"]
PAYMENT_ORDER = ["payment_ts", "payment_id"]

PAYMENT_CYCLE_COLUMNS = """
    payment_id student_id payment_ts cycle_start cycle_end
    hours_purchased price_per_hour_usd total_plan_value_usd
    cycle_status days_elapsed days_remaining student_type cycle_number
    country_code persona acquisition_channel first_subject join_date join_cohort payment_cohort
""".split()


def with_cycle_dates(payments: DataFrame, settings: Settings) -> DataFrame:
    """Add cycle dates and progress to each payment. All models get their cycle dates from here.

    A cycle counts as closed on its last day. A payment dated after the as-of date is open and has
    negative ``days_elapsed``.
    """
    cycle_columns = cycle_progress(settings) | {
        "payment_hour": F.expr("hour(payment_ts)")
    }
    return payments.withColumnRenamed("payment_date", "cycle_start").withColumns(
        cycle_columns
    )


def cycle_progress(settings: Settings) -> dict[str, Column]:
    """Return the :func:`with_cycle_dates` columns derived from ``cycle_start`` alone."""
    last_day = settings.last_day
    age_sql = f"datediff(DATE '{settings.as_of}', cycle_start)"
    return {
        "cycle_end": F.expr(f"date_add(cycle_start, {last_day})"),
        "cycle_status": F.expr(f"IF({age_sql} >= {last_day}, 'closed', 'open')"),
        "days_elapsed": F.expr(f"least({age_sql}, {last_day})"),
        "days_remaining": F.expr(f"greatest({last_day} - {age_sql}, 0)"),
        "payment_cohort": F.expr("trunc(cycle_start, 'month')"),
    }


def with_student(cycles: DataFrame, students: DataFrame) -> DataFrame:
    """Left join a table with one row per student. Unmatched students get nulls."""
    return look_up(cycles, students, "student_id", salt=["cycle_start", "payment_hour"])


def with_payment_history(
    cycles: DataFrame, students: DataFrame | None = None, since: date = date.min
) -> DataFrame:
    """Add payment history columns and, if ``students`` is given, student attributes.

    Adds ``cycle_number``, ``student_type``, ``first_payment_date`` and ``total_payments``.
    All payments on a student's first payment date are ``new``. Unmatched students get null attributes.
    Cycles that start before ``since`` count towards the history but are filtered out before both joins.
    """
    student_window = Window.partitionBy("student_id").orderBy(
        "cycle_start", "payment_hour"
    )
    hourly_counts = cycles.groupBy(*STUDENT_HOUR_KEY).count()
    hourly_history = hourly_counts.select(
        *STUDENT_HOUR_KEY,
        F.sum("count").over(preceding_rows_frame(student_window)).alias("_earlier"),
        F.sum("count")
        .over(full_partition_frame(student_window))
        .alias("total_payments"),
        F.min("cycle_start")
        .over(full_partition_frame(student_window))
        .alias("first_payment_date"),
    )
    if since > date.min:
        is_recent = on_or_after("cycle_start", since)
        cycles = cycles.filter(is_recent)
        hourly_history = hourly_history.filter(is_recent)
    if students is not None:
        hourly_history = hourly_history.join(students, "student_id", "left")
    rank_in_hour = F.row_number().over(
        Window.partitionBy(*STUDENT_HOUR_KEY).orderBy(*PAYMENT_ORDER)
    )
    history_columns = {
        "cycle_number": (F.zeroifnull("_earlier") + rank_in_hour).cast("int"),
        "student_type": F.expr(
            "IF(cycle_start = first_payment_date, 'new', 'returning')"
        ),
    }
    return (
        cycles.join(hourly_history, STUDENT_HOUR_KEY, "left")
        .withColumns(history_columns)
        .drop("_earlier")
    )


def with_renewal(
    cycles: DataFrame, candidates: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``renewed`` and ``renewal_hours`` from the first candidate payment in the renewal window.

    ``renewed`` is null until the renewal window closes. ``candidates`` must include ``cycles``.
    """
    deadline_days = settings.last_day + settings.renewal_days
    renewal_window = (
        Window.partitionBy("student_id")
        .orderBy(F.unix_date("cycle_start"))
        .rangeBetween(settings.cycle_days, deadline_days)
    )
    hourly_renewals = (
        candidates.groupBy(*STUDENT_HOUR_KEY)
        .agg(F.min(F.struct(*PAYMENT_ORDER, "hours_purchased")).alias("_renewal"))
        .withColumn("_renewal", F.min("_renewal").over(renewal_window))
    )
    is_window_closed = (
        f"date_add(cycle_start, {deadline_days}) <= DATE '{settings.as_of}'"
    )
    renewal_columns = {
        "renewed": F.expr(
            f"CASE WHEN {is_window_closed} THEN _renewal IS NOT NULL END"
        ),
        "renewal_hours": F.col("_renewal.hours_purchased"),
    }
    return (
        cycles.join(hourly_renewals, STUDENT_HOUR_KEY, "left")
        .withColumns(renewal_columns)
        .drop("_renewal")
    )


def with_payment_window_columns(cycles: DataFrame, **scans: Scan) -> DataFrame:
    """Add window columns computed over each student's earlier or later payments."""
    return scan_in_order(cycles, "student_id", "payment_ts", ["payment_id"], **scans)
