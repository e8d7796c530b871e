"""Streaming jobs that join lessons to plans to detect overbooking and track realised breakage.

Plans are static while a job runs, but payments are added and cycles close between runs. Each output
table therefore stores a checksum of the plans for each start date. When a job is rebuilt, it first
uses its lesson ledger to recompute the dates whose checksum has changed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS, IS_CLOSED, unbooked_usd
from unspent.functions.numbers import from_hundredths, sum_or_zero
from unspent.models.cycles import STUDENT_DAY_KEY, STUDENT_HOUR_KEY
from unspent.models.staging import PAYMENT_VALUE_COLUMNS, stage_lessons
from unspent.models.usage import aggregate_by_cycle
from unspent.settings import Settings
from unspent.sources.table import MicroBatch, Table
from unspent.sources.warehouse import Warehouse
from unspent.streaming.batches import StreamingJob, add_to_totals
from unspent.streaming.ledger import Ledger, PostedBatch

_HOURS = ("hours_before", "hours_after", "on_time_before", "on_time_after")


def alert_overbooking(
    raw_lessons: DataFrame, cycles: DataFrame, warehouse: Warehouse, settings: Settings
) -> StreamingJob:
    """Build a job that appends to ``overbooking_alerts`` when a plan exceeds its purchased hours.

    Each plan triggers at most one alert, as soon as the overbooking is detected.

    Args:
        cycles: One row per payment.
    """
    table_name = "overbooking_alerts"
    monitored_cycles = cycles.filter(HAS_HOURS)

    def append_alerts(
        table: Table, usage: DataFrame, min_start: date, max_start: date, **options
    ) -> None:
        alerts = usage.filter("hours_after > hours_purchased").selectExpr(
            "payment_id",
            *STUDENT_DAY_KEY,
            "hours_purchased",
            "hours_after AS hours_at_alert",
        )
        if table.partitions:
            alerts = alerts.join(
                table.read_between(min_start, max_start), "payment_id", "left_anti"
            )
        table.append(alerts, **options)

    def apply_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        ledger = Ledger(warehouse.table(f"{table_name}_ledger"), settings)
        posted = ledger.post(batch_df, batch)
        usage = _get_affected_cycles(batch, posted, monitored_cycles, ledger)
        append_alerts(
            warehouse.table(table_name), usage, posted.first, posted.last, batch=batch
        )

    table = warehouse.table(table_name)
    changed_dates, metadata = _find_changed_start_dates(table, monitored_cycles)
    if changed_dates or not table.exists:
        ledger = Ledger(warehouse.table(f"{table_name}_ledger"), settings)
        usage = _get_committed_usage(table, changed_dates, monitored_cycles, ledger)
        append_alerts(table, usage, date.min, date.max, notes=metadata)
    return StreamingJob(
        "alert_overbooking", warehouse, stage_lessons(raw_lessons), apply_batch
    )


def track_realised_breakage(
    raw_lessons: DataFrame, cycles: DataFrame, warehouse: Warehouse, settings: Settings
) -> StreamingJob:
    """Build a job that totals closed-cycle breakage per close date in ``live_realised_breakage``.

    Each batch subtracts the plan value consumed by its lessons. ``late_correction_usd`` is the part
    of that adjustment caused by lessons loaded after the cycle closed.

    Args:
        cycles: One row per payment.
    """
    table_name = "live_realised_breakage"
    closed_cycles = cycles.filter(IS_CLOSED)

    def aggregate_breakage(usage: DataFrame, *, as_delta: bool) -> DataFrame:
        amounts = {
            prefix: unbooked_usd(f"{prefix}_after")
            - int(as_delta) * unbooked_usd(f"{prefix}_before")
            for prefix in ("hours", "on_time")
        }
        return (
            usage.withColumns(
                {"realised": amounts["hours"], "if_on_time": amounts["on_time"]}
            )
            .groupBy(F.col("cycle_end").alias("close_date"))
            .agg(
                F.expr(f"count_if({not as_delta}) AS closed_cycles"),
                sum_or_zero("realised").alias("realised_usd"),
                sum_or_zero("realised - if_on_time").alias("late_correction_usd"),
            )
        )

    def apply_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        ledger = Ledger(warehouse.table(f"{table_name}_ledger"), settings)
        usage = _get_affected_cycles(
            batch, ledger.post(batch_df, batch), closed_cycles, ledger
        )
        deltas = aggregate_breakage(usage, as_delta=True)
        add_to_totals(warehouse.table(table_name), deltas, ["close_date"], batch)

    table = warehouse.table(table_name)
    changed_dates, metadata = _find_changed_start_dates(table, closed_cycles)
    if changed_dates or not table.exists:
        ledger = Ledger(warehouse.table(f"{table_name}_ledger"), settings)
        totals = aggregate_breakage(
            _get_committed_usage(table, changed_dates, closed_cycles, ledger),
            as_delta=False,
        )
        if table.exists:
            start_sql = f"date_sub(close_date, {settings.last_day})"
            totals = totals.union(
                table.read().filter(
                    _date_in_sql(start_sql, metadata["plans"].keys() - changed_dates)
                )
            )
        table.overwrite(totals, notes=metadata)
    return StreamingJob(
        "track_realised", warehouse, stage_lessons(raw_lessons), apply_batch
    )


def _find_changed_start_dates(table: Table, cycles: DataFrame) -> tuple[set[str], dict]:
    """Return the start dates whose plan checksum has changed, and the new metadata to commit."""
    checksum = F.bit_xor(F.xxhash64("payment_id", "cycle_end", *PAYMENT_VALUE_COLUMNS))
    checksums = dict(
        cycles.groupBy(F.col("cycle_start").cast("string")).agg(checksum).collect()
    )
    differences = checksums.items() ^ table.notes.get("plans", {}).items()
    return {start_date for start_date, _ in differences}, {"plans": checksums}


def _get_committed_usage(
    table: Table, start_dates: set[str], cycles: DataFrame, ledger: Ledger
) -> DataFrame:
    """Return the cycles for ``start_dates``, with hours as of the table's last committed batch."""
    cycles = cycles.filter(_date_in_sql("cycle_start", start_dates))
    if not start_dates or not ledger.table.exists:
        return cycles.withColumns(dict.fromkeys(_HOURS, from_hundredths("0")))
    daily_totals = ledger.days_of(
        cycles,
        date.fromisoformat(min(start_dates)),
        date.fromisoformat(max(start_dates)),
    )
    return _with_hours(cycles, daily_totals, table.last_batch_number, ledger.settings)


def _get_affected_cycles(
    batch: MicroBatch, posted: PostedBatch, cycles: DataFrame, ledger: Ledger
) -> DataFrame:
    """Return the cycles whose usage increased in this batch, with their booked hours."""
    daily_totals = ledger.days_of(posted.days, posted.first, posted.last)
    usage = _with_hours(
        posted.nearby(cycles), daily_totals, batch.number, ledger.settings
    )
    return usage.filter("hours_after > hours_before")


def _with_hours(
    cycles: DataFrame, daily_totals: DataFrame, batch_id: int, settings: Settings
) -> DataFrame:
    """Add total and on-time (loaded by cycle end) booked hours, before and after a batch."""
    conditions = [
        f"batch_id <= {max_batch_id} AND {load_filter}"
        for load_filter in ("true", "load_date <= cycle_end")
        for max_batch_id in (batch_id - 1, batch_id)
    ]
    sums = [
        F.expr(f"sum(IF({cond}, hundredths, 0)) AS {name}")
        for cond, name in zip(conditions, _HOURS)
    ]
    usage = aggregate_by_cycle(
        cycles, daily_totals, settings, *sums, per=STUDENT_HOUR_KEY
    )
    hour_columns = {name: from_hundredths(f"coalesce({name}, 0)") for name in _HOURS}
    return cycles.join(usage, STUDENT_HOUR_KEY, "left").withColumns(hour_columns)


def _date_in_sql(date_sql: str, dates: set[str]) -> str:
    literals = ", ".join(f"DATE '{iso_date}'" for iso_date in dates)
    return f"{date_sql} IN ({literals})" if dates else "false"
