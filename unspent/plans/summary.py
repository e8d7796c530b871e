"""Maintain the daily summary: snapshots aggregated by date, status and plan size."""

from pyspark.sql import functions as F

from unspent.functions.numbers import sum_or_zero
from unspent.models.graph import Models
from unspent.plans.facts import DAILY_FACT, update_facts
from unspent.reports.dashboard import (
    build_daily_summary,
    compute_outstanding_from_summary,
)
from unspent.sources.warehouse import Warehouse

SUMMARY_TABLE = "agg_breakage_daily"

# Metadata key for the version of the daily fact that a table was derived from.
SNAPSHOT_VERSION = "snapshot_version"

_GRAIN = ("snapshot_date", "cycle_status", "hours_purchased")


def update_summary(warehouse: Warehouse) -> None:
    """Sync the summary with the stored snapshots, regardless of which jobs changed them.

    Appended snapshots are added incrementally. Only repaired or expired weeks are re-aggregated.
    """
    snapshots = warehouse.table(DAILY_FACT)
    summary = warehouse.table(SUMMARY_TABLE)
    synced_version = summary.notes.get(SNAPSHOT_VERSION, 0)
    if synced_version == snapshots.version:
        return
    changes = snapshots.changes_since(synced_version)
    totals = build_daily_summary(changes.new_rows)
    if synced_version:
        week = F.expr(f"CAST({snapshots.layout.partition} AS STRING)")
        sums = [
            sum_or_zero(name).alias(name)
            for name in totals.drop(*_GRAIN, "payments").columns
        ]
        totals = (
            totals.unionByName(summary.read().filter(~week.isin(*changes.rewritten)))
            .groupBy(*_GRAIN)
            .agg(F.expr("sum(payments) AS payments"), *sums)
        )
    summary.overwrite(totals, notes={SNAPSHOT_VERSION: snapshots.version})


def refresh_summary(models: Models, warehouse: Warehouse) -> None:
    """Append new snapshots, update the summary, and rebuild ``outstanding_daily`` from it."""
    update_facts(models, warehouse, [DAILY_FACT])
    update_summary(warehouse)
    outstanding = compute_outstanding_from_summary(
        warehouse.read(SUMMARY_TABLE), models.settings
    )
    warehouse.table("outstanding_daily").overwrite(outstanding)


def write_summary_from_raw(models: Models, warehouse: Warehouse) -> None:
    """Rebuild the summary from raw data without storing the intermediate snapshots."""
    totals = build_daily_summary(models.valued_days())
    warehouse.table(SUMMARY_TABLE).overwrite(totals, notes={SNAPSHOT_VERSION: 0})
