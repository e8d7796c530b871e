"""Fact table audits: mismatches between fact tables and rows that are stale against the source."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import IS_CLOSED
from unspent.functions.numbers import from_hundredths, sum_or_zero
from unspent.models.cycles import STUDENT_DAY_KEY
from unspent.models.usage import lesson_days, aggregate_by_cycle
from unspent.operators.ordered import full_partition_frame
from unspent.operators.series import calendar_window
from unspent.settings import Settings


def find_snapshot_mismatches(
    payment_fact: DataFrame, daily_fact: DataFrame
) -> DataFrame:
    """Return payments whose booked hours differ between the payment fact and the latest snapshot.

    In a full build this has two causes: a payment dated after the as-of date has no snapshot, and
    a lesson dated after it counts in the payment fact only.
    """
    latest_snapshots = daily_fact.groupBy("payment_id").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.max_by("hours_booked_so_far", "snapshot_date").alias("snapshot_hours"),
    )
    return (
        payment_fact.join(latest_snapshots, "payment_id", "left")
        .filter("hours_booked_so_far IS DISTINCT FROM snapshot_hours")
        .selectExpr(
            "payment_id",
            "snapshot_date",
            "hours_booked_so_far AS fact_hours",
            "snapshot_hours",
            "IF(snapshot_date IS NULL, 'no_snapshot', 'future_lessons') AS reason",
        )
    )


def find_stale_payments_after_outage(
    cycles: DataFrame, lessons: DataFrame, settings: Settings, last_run: date
) -> DataFrame:
    """Return payments left stale or missing if the fact built on ``last_run`` is next merged today.

    These payments are outside the lookback window, but were loaded, closed or received lessons
    between the runs. Load dates determine each run's input, so neither fact needs to be built.
    """
    loaded_by_last_run = f"load_date <= DATE '{last_run}'"
    cycles_outside_lookback = cycles.filter(
        F.col("cycle_start") < settings.lookback_start
    )
    booked_totals = aggregate_by_cycle(
        cycles_outside_lookback,
        lesson_days(lessons, F.expr(f"{loaded_by_last_run} AS was_seen")),
        settings,
        F.expr("sum(IF(was_seen, hundredths, 0)) AS booked_then"),
        F.expr("sum(hundredths) AS booked_now"),
    )
    problem_sql = f"""
        CASE WHEN NOT {loaded_by_last_run} THEN 'missing'
             WHEN cycle_end > DATE '{last_run}' THEN 'stuck_open'
             WHEN booked_then != booked_now THEN 'hours_changed' END AS problem"""
    stored_hours = F.when(
        F.expr(loaded_by_last_run), from_hundredths("coalesce(booked_then, 0)")
    )
    return (
        cycles_outside_lookback.join(booked_totals, STUDENT_DAY_KEY, "left")
        .select(
            "payment_id",
            F.expr(problem_sql),
            stored_hours.alias("stored_hours"),
            from_hundredths("coalesce(booked_now, 0)").alias("true_hours"),
        )
        .filter("problem IS NOT NULL")
    )


def lookback_coverage(
    cycles: DataFrame, lessons: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the distribution of lookback lengths daily merges need to finalise closed cycles.

    A row is final once its cycle has ended and its payment and all its lessons have been
    loaded. ``covered_share`` is the share of closed cycles for which ``lookback_days`` is enough.
    """
    closed_cycles = cycles.filter(IS_CLOSED)
    lesson_loads = lessons.groupBy("student_id", "booking_date").agg(
        F.expr("max(load_date) AS day")
    )
    latest_loads = aggregate_by_cycle(
        closed_cycles, lesson_loads, settings, F.expr("max(day) AS last_delivery")
    )
    required_days = (
        "datediff(greatest(cycle_end, load_date, last_delivery), cycle_start)"
    )
    window = calendar_window("lookback_days")
    covered_share = F.sum("cycles").over(window) / F.sum("cycles").over(
        full_partition_frame(window)
    )
    return (
        closed_cycles.join(latest_loads, STUDENT_DAY_KEY, "left")
        .groupBy(F.expr(f"{required_days} AS lookback_days"))
        .agg(
            F.expr("count(*) AS cycles"),
            sum_or_zero("total_plan_value_usd").alias("plan_value_usd"),
        )
        .withColumn("covered_share", covered_share)
    )
