"""The warehouse directory and the storage layout of its tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from unspent.sources.files import Folder
from unspent.sources.scratch import new_scratch_path
from unspent.sources.table import UNPARTITIONED, DatePartitioning, Table
from unspent.sources.versions import VersioningSpec

CLUSTER_BY = ("cycle_start", "cycle_status")

VERSIONED_TABLES = {
    "dim_students_current": VersioningSpec("student_id", ("rewrites",)),
    "live_students": VersioningSpec("student_id", ("updated_ts", "update_id")),
    "live_cycle_usage": VersioningSpec(
        "payment_id", ("batch_id",), sort_by=("cycle_start",)
    ),
}

_BY_CYCLE_START = DatePartitioning("cycle_start", "month")
_BY_BOOKING_DATE = DatePartitioning("booking_date", "month")
_BY_LOAD_DATE = DatePartitioning("load_date", "month")
_BY_RUN_DATE = DatePartitioning("run_date", "day")

_ID_AND_USD_COLUMNS = (
    "payment_id",
    "student_id",
    "price_per_hour_usd",
    "total_plan_value_usd",
    "breakage_usd",
    "estimated_breakage_usd",
    "commission_usd",
    "total_revenue_usd",
)

# Unlisted tables are unpartitioned: they are only appended to or fully overwritten.
_LAYOUTS = {
    "raw_students": _BY_LOAD_DATE,
    "raw_payments": _BY_LOAD_DATE,
    "raw_lessons": _BY_LOAD_DATE,
    "fct_payments": DatePartitioning("cycle_start", "month", CLUSTER_BY),
    "fct_breakage_daily": DatePartitioning(
        "snapshot_date", "week", CLUSTER_BY, _ID_AND_USD_COLUMNS, repetitive=True
    ),
    "revenue_journal": DatePartitioning("posting_date", "month"),
    "fct_lessons": _BY_BOOKING_DATE,
    "payment_cycles": _BY_CYCLE_START,
    "payment_attributes": _BY_CYCLE_START,
    "check_results": _BY_RUN_DATE,
    "rule_violations": _BY_RUN_DATE,
    "reconciliations": _BY_RUN_DATE,
    "run_log": _BY_RUN_DATE,
    "live_lessons": _BY_BOOKING_DATE,
    "live_cycle_usage_ledger": _BY_BOOKING_DATE,
    "overbooking_alerts": _BY_CYCLE_START,
    "overbooking_alerts_ledger": _BY_BOOKING_DATE,
    "live_realised_breakage_ledger": _BY_BOOKING_DATE,
    **{name: spec.layout for name, spec in VERSIONED_TABLES.items()},
}


@dataclass(frozen=True)
class Warehouse:
    """A catalog of named tables, each stored in its own subdirectory of ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Open a table at its latest commit. The table does not have to exist yet."""
        return Table(
            self.spark, f"{self.path}/{name}", _LAYOUTS.get(name, UNPARTITIONED)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, keeping only the latest record per key if it is versioned."""
        df = self.table(name).read()
        return VERSIONED_TABLES[name].current(df) if name in VERSIONED_TABLES else df

    def table_names(self) -> list[str]:
        """Return the names of all existing tables."""
        return [
            name
            for name in Folder(self.spark, self.path).names()
            if self.table(name).exists
        ]

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)
