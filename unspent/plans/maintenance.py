"""Fact table maintenance that leaves metric values unchanged: retention and clustering."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from unspent.models import facts
from unspent.models.graph import Models
from unspent.plans.facts import (
    DAILY_FACT,
    EXPIRED_BEFORE,
    PAYMENT_FACT,
    fact_base,
    build_run_metadata,
    with_run_dates,
)
from unspent.session import small_splits
from unspent.sources.table import Table
from unspent.sources.warehouse import CLUSTER_BY, Warehouse


def expire_snapshots(models: Models, warehouse: Warehouse) -> None:
    """Delete snapshots older than the retention period from the daily fact.

    Fully expired partitions are dropped without a scan; only the boundary partition is rewritten.
    """
    table = warehouse.table(DAILY_FACT)
    cutoff = models.settings.retention_start
    last_expired_date = cutoff - timedelta(days=1)
    if table.read_between(date.min, last_expired_date).isEmpty():
        return
    expired = table.partitions_between(date.min, last_expired_date)
    boundary_partitions = set(expired).intersection(
        table.partitions_between(cutoff, cutoff)
    )
    retained_rows = table.read(boundary_partitions).filter(
        F.col("snapshot_date") >= cutoff
    )
    with small_splits(warehouse.spark):
        table.replace(
            expired, retained_rows, clustered=True, notes={EXPIRED_BEFORE: str(cutoff)}
        )


def rebuild_clustered(models: Models, warehouse: Warehouse) -> None:
    """Rebuild the payment fact with the layout of :func:`write_clustered`."""
    with fact_base(models, warehouse, by_day=False) as base:
        payments = with_run_dates(
            facts.build_payment_fact(base, models.settings), models.settings
        )
        write_clustered(
            warehouse.table(PAYMENT_FACT),
            payments,
            notes=build_run_metadata(models.settings),
        )


def write_clustered(table: Table, payments: DataFrame, **options) -> None:
    """Overwrite a payments table, clustering its files by cycle start and status.

    Every write sorts within files; this one also range-partitions across them to enable file
    skipping. Nothing is committed if a payment was lost or duplicated.
    """

    def compute_checksum(df: DataFrame) -> Row:
        return df.selectExpr(
            "count(*) AS rows", "bit_xor(xxhash64(payment_id)) AS ids"
        ).first()

    def validate_write(written: DataFrame) -> None:
        if compute_checksum(written) != compute_checksum(payments):
            raise RuntimeError(f"clustering {table.path} lost or doubled payments")

    partitioned = payments.repartitionByRange(*CLUSTER_BY, "payment_id")
    table.overwrite(partitioned, clustered=True, audit=validate_write, **options)
