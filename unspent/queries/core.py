"""Queries for the core models: staging, cycles, usage, dimensions and facts."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.breakage import burn_rate
from unspent.models import facts, rates
from unspent.models.graph import Models
from unspent.plans import tables
from unspent.plans.facts import DAILY_FACT, PAYMENT_FACT, update_facts
from unspent.plans.summary import write_summary_from_raw
from unspent.settings import DEFAULTS, Settings
from unspent.sources.warehouse import Warehouse

_THIRTY_DAY_CYCLE_SETTINGS = replace(DEFAULTS, as_of=date(2026, 5, 1), cycle_days=30)


def stg_students(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create and return the ``stg_students`` view: valid students with cleaned attributes."""
    return tables.create_view(Models.read(spark, data_dir, settings), "stg_students")


def stg_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create and return the ``stg_payments`` view: valid payments with their date and value."""
    return tables.create_view(Models.read(spark, data_dir, settings), "stg_payments")


def stg_lessons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create and return the ``stg_lessons`` view: valid lessons with their booking date."""
    return tables.create_view(Models.read(spark, data_dir, settings), "stg_lessons")


def payment_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create and return the ``payment_cycles`` view: numbered cycles with student attributes."""
    return tables.create_view(Models.read(spark, data_dir, settings), "payment_cycles")


def cycle_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lessons booked and hours remaining in each payment's cycle."""
    models = Models.read(spark, data_dir, settings)
    return models.used(models.cycles).select(
        "payment_id",
        "hours_booked_so_far",
        "lessons_count",
        "last_booking_date",
        "hours_remaining",
        "is_fully_booked",
        "is_overbooked",
        burn_rate().alias("daily_burn_rate"),
    )


def cumulative_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return booked and remaining hours for each day of each cycle."""
    models = Models.read(spark, data_dir, settings)
    return facts.cycle_days(models.used(models.cycles), settings).select(
        "payment_id",
        "snapshot_date",
        "days_remaining",
        "hours_booked_today",
        "hours_booked_so_far",
        "hours_remaining",
        "is_fully_booked",
        "is_overbooked",
    )


def historical_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean breakage rate of closed cycles, per plan size and overall."""
    return rates.compute_historical_rates(
        Models.read(spark, data_dir, settings).rate_totals(), settings
    )


def point_in_time_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the historical breakage rates as of each past date."""
    return rates.point_in_time_rates(
        Models.read(spark, data_dir, settings).rate_totals(), settings
    )


def dim_students(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the student dimension."""
    warehouse = Warehouse.scratch(spark)
    tables.write_student_dimension(Models.read(spark, data_dir, settings), warehouse)
    return warehouse.read("dim_students")


def dim_students_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return every version of each student's attributes."""
    warehouse = Warehouse.scratch(spark)
    tables.write_student_history(Models.read(spark, data_dir, settings), warehouse)
    return warehouse.read("dim_students_history")


def fct_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the payment fact and return its breakage and revenue columns."""
    return _build_and_read_fact(PAYMENT_FACT, spark, data_dir, settings).select(
        "payment_id",
        "student_id",
        "cycle_start",
        "cycle_end",
        "cycle_status",
        "hours_purchased",
        "hours_booked_so_far",
        "estimation_method",
        "breakage_hours",
        "breakage_usd",
        "is_estimate",
        "commission_usd",
        "total_revenue_usd",
    )


def fct_payments_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the payment fact and return all business columns, including student data and rates."""
    payment_fact = _build_and_read_fact(PAYMENT_FACT, spark, data_dir, settings)
    return payment_fact.drop("updated_at", "first_run", "last_run")


def rebuild_with_overrides(
    spark: SparkSession, data_dir: str, settings: Settings = _THIRTY_DAY_CYCLE_SETTINGS
) -> DataFrame:
    """Rebuild the payment fact with a different as-of date and cycle length."""
    return _build_and_read_fact(PAYMENT_FACT, spark, data_dir, settings).select(
        "payment_id",
        "cycle_end",
        "cycle_status",
        "days_elapsed",
        "hours_booked_so_far",
        "breakage_hours",
        "breakage_usd",
    )


def fct_breakage_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the daily fact and return each snapshot's usage, breakage and revenue."""
    return _build_and_read_fact(DAILY_FACT, spark, data_dir, settings).select(
        "payment_id",
        "snapshot_date",
        "cycle_status",
        "days_elapsed",
        "hours_booked_so_far",
        "daily_burn_rate",
        "estimation_method",
        "breakage_hours",
        "breakage_usd",
        "commission_usd",
        "total_revenue_usd",
    )


def fct_breakage_daily_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the daily fact and return all business columns, including segments and rates."""
    return _build_and_read_fact(DAILY_FACT, spark, data_dir, settings).drop(
        "updated_at", "run_date"
    )


def fct_lessons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the lesson fact."""
    warehouse = Warehouse.scratch(spark)
    tables.write_lesson_fact(Models.read(spark, data_dir, settings), warehouse)
    return warehouse.read("fct_lessons")


def agg_breakage_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the daily snapshots aggregated by date, status and plan size."""
    warehouse = Warehouse.scratch(spark)
    write_summary_from_raw(Models.read(spark, data_dir, settings), warehouse)
    return warehouse.read("agg_breakage_daily")


def _build_and_read_fact(
    fact: str, spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    update_facts(
        Models.read(spark, data_dir, settings), warehouse, [fact], rebuild=True
    )
    return warehouse.read(fact)
