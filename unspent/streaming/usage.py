"""Streaming jobs that maintain usage aggregates per date and country, and per plan.

Each batch of lessons is pre-aggregated by student and date before any join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.numbers import from_hundredths
from unspent.models.cycles import with_cycle_dates
from unspent.models.staging import (
    PAYMENT_VALUE_COLUMNS,
    stage_lessons,
    stage_payments,
    deduplicate_payments,
)
from unspent.models.usage import cycle_usage, lesson_days, with_usage
from unspent.operators.lookup import prefilter_by_keys
from unspent.settings import Settings
from unspent.sources.scratch import temporary
from unspent.sources.table import MicroBatch
from unspent.sources.warehouse import VERSIONED_TABLES, Warehouse
from unspent.streaming.batches import StreamingJob, add_to_totals, get_date_range
from unspent.streaming.ledger import Ledger

_PAYMENT_COLUMNS = ["payment_id", *PAYMENT_VALUE_COLUMNS, "load_date"]
_USAGE_COLUMNS = [
    "cycle_start",
    "cycle_end",
    "hours_booked_so_far",
    "lessons_count",
    "hours_remaining",
]


def count_bookings(
    raw_lessons: DataFrame, students: DataFrame, warehouse: Warehouse
) -> StreamingJob:
    """Build a job that totals lessons and hours per date and country in ``live_daily_bookings``.

    Args:
        students: A static lookup table with one row per student.
    """

    def apply_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = warehouse.table("live_daily_bookings")
        totals = (
            lesson_days(batch_df, F.expr("load_date > booking_date AS is_late"))
            .join(students, "student_id", "left")
            .groupBy("booking_date", "country_code")
            .agg(
                F.expr("sum(lessons) AS lessons"),
                from_hundredths("sum(hundredths)").alias("hours_booked"),
                F.expr("sum(IF(is_late, lessons, 0)) AS late_lessons"),
            )
        )
        add_to_totals(table, totals, ["booking_date", "country_code"], batch)

    return StreamingJob(
        "count_bookings", warehouse, stage_lessons(raw_lessons), apply_batch
    )


def track_cycle_usage(
    raw_payments: DataFrame,
    raw_lessons: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
) -> StreamingJob:
    """Build a job that upserts each plan's booked and remaining hours into ``live_cycle_usage``.

    The job reads both the payment and lesson streams. Lessons are stored as daily totals in a
    ledger, so they count whether they arrive before or after their payment. Each batch recomputes
    only its own payments and the cycles affected by its lessons.
    """

    def apply_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = warehouse.table("live_cycle_usage")
        ledger = Ledger(warehouse.table("live_cycle_usage_ledger"), settings)
        posted = ledger.post(batch_df.filter("lesson_id IS NOT NULL"), batch)

        versions = batch_df.filter("payment_id IS NOT NULL").select(*_PAYMENT_COLUMNS)
        if table.exists:
            affected_cycles = ledger.booked_into(table.read(), posted)
            payment_ids = versions.select("payment_id").union(
                affected_cycles.select("payment_id")
            )
            existing = prefilter_by_keys(table.read(), payment_ids).select(
                *_PAYMENT_COLUMNS
            )
            versions = versions.unionByName(existing)

        with temporary(
            with_cycle_dates(deduplicate_payments(versions), settings)
        ) as cycles:
            daily_totals = ledger.days_of(
                cycles, *get_date_range(cycles, "cycle_start")
            )
            usage = with_usage(
                cycles, cycle_usage(cycles, daily_totals, settings), settings
            )
            updates = usage.selectExpr(
                *_PAYMENT_COLUMNS, *_USAGE_COLUMNS, f"{batch.number}L AS batch_id"
            )
            VERSIONED_TABLES["live_cycle_usage"].upsert(table, updates, batch=batch)

    payments = stage_payments(raw_payments)
    events = payments.unionByName(stage_lessons(raw_lessons), allowMissingColumns=True)
    return StreamingJob("track_cycle_usage", warehouse, events, apply_batch)
