"""Publish the dashboard datasets as one atomic release.

The datasets are written to a new folder, then the ``dashboard`` table is updated to point to it.
Readers get all eight datasets from the same run, even while the next release is being written.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.models.graph import Models
from unspent.plans.facts import DAILY_FACT, PAYMENT_FACT
from unspent.plans.summary import SUMMARY_TABLE, update_summary
from unspent.reports.dashboard import build_dashboard_datasets
from unspent.session import run_concurrently
from unspent.sources.warehouse import Warehouse


def publish_dashboard(models: Models, warehouse: Warehouse) -> None:
    """Compute all dashboard datasets from the fact tables and publish them atomically."""
    settings = models.settings
    update_summary(warehouse)
    datasets = build_dashboard_datasets(
        *map(warehouse.read, (PAYMENT_FACT, DAILY_FACT, SUMMARY_TABLE)), settings
    )
    release_id = f"{settings.as_of}-{uuid4().hex}"
    release_warehouse = _get_release_warehouse(warehouse, release_id)
    writers = [
        partial(release_warehouse.table(name).overwrite, df)
        for name, df in datasets.items()
    ]
    run_concurrently(warehouse.spark, *writers)
    pointer = warehouse.spark.range(0, 1, numPartitions=1).select(
        F.lit(settings.as_of).alias("as_of"), F.lit(release_id).alias("release")
    )
    warehouse.table("dashboard").overwrite(pointer)


def read_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the datasets of the latest complete release, keyed by name."""
    release_warehouse = _get_release_warehouse(
        warehouse, warehouse.read("dashboard").first().release
    )
    return {
        name: release_warehouse.read(name) for name in release_warehouse.table_names()
    }


def _get_release_warehouse(warehouse: Warehouse, release_id: str) -> Warehouse:
    return Warehouse(
        warehouse.spark, f"{warehouse.path}/dashboard/releases/{release_id}"
    )
