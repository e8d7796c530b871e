"""Queries that simulate incremental runs, each reading only data delivered by its run date."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.functions.breakage import IS_CLOSED
from unspent.functions.numbers import sum_or_zero, round_to_two_places
from unspent.models.graph import Models
from unspent.plans import maintenance, repairs, tables
from unspent.plans.build import refresh
from unspent.plans.facts import DAILY_FACT, PAYMENT_FACT, update_facts
from unspent.plans.journal import post_revenue
from unspent.plans.summary import SUMMARY_TABLE, refresh_summary
from unspent.settings import DEFAULTS, Settings
from unspent.sources.warehouse import CLUSTER_BY, Warehouse

# Run schedules, expressed as days before the as-of date.
THREE_DAY_SCHEDULE = (2, 1, 0)
MISSED_DAY_SCHEDULE = (3, 2, 0)
MISSED_WEEK_SCHEDULE = (7, 0)
FORTNIGHTLY_SCHEDULE = (28, 14, 0)


def run_schedule(
    job: Callable[[Models, Warehouse], object],
    spark: SparkSession,
    models: Models,
    schedule: Sequence[int],
) -> Warehouse:
    """Run a job once per scheduled date in a new scratch warehouse, and return the warehouse."""
    warehouse = Warehouse.scratch(spark)
    for days_ago in schedule:
        job(models.on(models.settings.days_ago(days_ago)), warehouse)
    return warehouse


def daily_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each mart's row count and booked hours after each of three daily runs."""
    models = Models.read(spark, data_dir, settings)
    return run_schedule(refresh, spark, models, THREE_DAY_SCHEDULE).read("run_log")


def fct_payments_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the payment fact after three daily merges, with each row's first and last run."""
    models = Models.read(spark, data_dir, settings)
    warehouse = run_schedule(
        partial(update_facts, names=[PAYMENT_FACT]), spark, models, THREE_DAY_SCHEDULE
    )
    return warehouse.read(PAYMENT_FACT).select(
        "payment_id",
        "first_run",
        "last_run",
        "cycle_status",
        "hours_booked_so_far",
        "breakage_hours",
        "is_overbooked",
    )


def fct_breakage_daily_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily fact after three runs, the last of which backfills a missed day."""
    models = Models.read(spark, data_dir, settings)
    job = partial(update_facts, names=[DAILY_FACT])
    warehouse = run_schedule(job, spark, models, MISSED_DAY_SCHEDULE)
    return warehouse.read(DAILY_FACT).select(
        "payment_id",
        "snapshot_date",
        "run_date",
        "hours_booked_so_far",
        "breakage_hours",
    )


def facts_from_stored_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate stored cycles and derived facts by start and status after three daily runs."""
    models = Models.read(spark, data_dir, settings)
    warehouse = run_schedule(
        tables.update_facts_from_stored_cycles, spark, models, THREE_DAY_SCHEDULE
    )

    def summarise_table(table_name: str) -> DataFrame:
        hours = breakage = round_to_two_places("NULL")
        if table_name != "payment_cycles":
            hours = sum_or_zero("hours_booked_so_far")
            breakage = F.when(F.expr(IS_CLOSED), sum_or_zero("actual_breakage_usd"))
        return (
            warehouse.read(table_name)
            .groupBy(F.lit(table_name).alias("table_name"), *CLUSTER_BY)
            .agg(
                F.expr("count(*) AS row_count"),
                hours.alias("booked_hours"),
                breakage.alias("actual_breakage_usd"),
            )
        )

    return reduce(
        DataFrame.union,
        map(summarise_table, ("payment_cycles", PAYMENT_FACT, DAILY_FACT)),
    )


def summary_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily summary table after three runs, the last of which backfills a missed day."""
    models = Models.read(spark, data_dir, settings)
    return run_schedule(refresh_summary, spark, models, MISSED_DAY_SCHEDULE).read(
        SUMMARY_TABLE
    )


def revenue_journal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Post closed-cycle revenue and adjustments for late lessons, and return the journal."""
    warehouse = Warehouse.scratch(spark)
    post_revenue(Models.read(spark, data_dir, settings), warehouse)
    return warehouse.read("revenue_journal").drop("student_id")


def attributes_at_insert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each payment's student attributes, frozen at insert, after three fortnightly runs."""
    models = Models.read(spark, data_dir, settings)
    warehouse = run_schedule(
        tables.merge_payment_attributes, spark, models, FORTNIGHTLY_SCHEDULE
    )
    return warehouse.read("payment_attributes").select(
        "payment_id",
        "first_run",
        "cycle_number",
        "persona",
        "country_code",
        "total_payments",
        "lifecycle_stage",
    )


def payment_cycles_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stored payment cycles after three daily merges."""
    models = Models.read(spark, data_dir, settings)
    warehouse = run_schedule(
        tables.merge_payment_cycles, spark, models, THREE_DAY_SCHEDULE
    )
    return warehouse.read("payment_cycles").select(
        "payment_id",
        "cycle_start",
        "last_run",
        "cycle_status",
        "days_elapsed",
        "cycle_number",
        "student_type",
    )


def dim_students_change_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current student attributes after three fortnightly merges of changed rows only."""
    models = Models.read(spark, data_dir, settings)
    warehouse = run_schedule(
        tables.merge_changed_students, spark, models, FORTNIGHTLY_SCHEDULE
    )
    return warehouse.read("dim_students_current")


def snapshot_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update a week-old daily fact, expire old snapshots, and summarise the rest by date."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    last_week_models = Models(models.raw, replace(settings, as_of=settings.days_ago(7)))
    update_facts(last_week_models, warehouse, [DAILY_FACT])
    update_facts(models, warehouse, [DAILY_FACT])
    maintenance.expire_snapshots(models, warehouse)
    return (
        warehouse.read(DAILY_FACT)
        .groupBy("snapshot_date")
        .agg(
            F.expr("count(*) AS snapshots"),
            F.expr("count_if(NOT is_estimate) AS closed_snapshots"),
            sum_or_zero("hours_booked_so_far").alias("hours_booked"),
        )
    )


def restate_late_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the daily fact as daily runs reported it, restate it, and return the corrections."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    repairs.rebuild_as_reported(models, warehouse)
    return repairs.restate_snapshots(models, warehouse)


def restate_stale_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restate the payment fact after a week of missed runs, and return the corrections."""
    models = Models.read(spark, data_dir, settings)
    job = partial(update_facts, names=[PAYMENT_FACT])
    warehouse = run_schedule(job, spark, models, MISSED_WEEK_SCHEDULE)
    return repairs.restate_payments(models.on(settings.as_of), warehouse)


def fct_payments_clustered(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    starts: tuple[date, date] = (date(2026, 1, 1), date(2026, 3, 31)),
) -> DataFrame:
    """Write the payment fact clustered by date, and aggregate cycles in the ``starts`` range."""
    warehouse = Warehouse.scratch(spark)
    maintenance.rebuild_clustered(Models.read(spark, data_dir, settings), warehouse)
    return (
        warehouse.table(PAYMENT_FACT)
        .read_between(*starts)
        .groupBy("cycle_start", "cycle_status")
        .agg(
            F.expr("count(*) AS payments"),
            sum_or_zero("total_plan_value_usd").alias("plan_value_usd"),
            sum_or_zero("hours_booked_so_far").alias("hours_booked"),
            sum_or_zero("commission_usd").alias("commission_usd"),
        )
    )
