"""Queries for data quality checks and their supporting audits."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from unspent.models.graph import Models
from unspent.plans import build
from unspent.plans.checks import CheckRunner
from unspent.plans.facts import DAILY_FACT, PAYMENT_FACT, update_facts
from unspent.plans.load import quarantine_rejects
from unspent.plans.sizing import tune_shuffle_for_snapshots
from unspent.quality import cycle_audits, fact_audits, source_audits
from unspent.quality.checks import RECONCILIATION, RULE, SCHEMA
from unspent.queries.runs import THREE_DAY_SCHEDULE, run_schedule
from unspent.settings import DEFAULTS, Settings
from unspent.sources.scratch import materialise
from unspent.sources.warehouse import Warehouse


def checks_staging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the 18 schema checks on the staging views and store the results."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    return _run_schema_checks("staging", models, warehouse)


def checks_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the 8 schema checks on the payment cycles and store the results."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    return _run_schema_checks("cycles", models, warehouse)


def checks_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the dimension and both facts, run their 20 schema checks and store the results."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    build.write_marts(models, warehouse, rebuild=True)
    return _run_schema_checks("marts", models, warehouse)


def checks_business_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the payment fact, run the 8 business rules, and store and return the violations."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    update_facts(models, warehouse, [PAYMENT_FACT])
    CheckRunner(models, warehouse).run(["payment_cycles", PAYMENT_FACT], [RULE])
    return warehouse.read("rule_violations").select(
        "rule_name", "payment_id", "severity"
    )


def checks_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile staging with the payment fact after three daily merges and store the results."""
    models = Models.read(spark, data_dir, settings)
    warehouse = run_schedule(
        partial(update_facts, names=[PAYMENT_FACT]), spark, models, THREE_DAY_SCHEDULE
    )
    CheckRunner(models.on(settings.as_of), warehouse).run(
        [PAYMENT_FACT], [RECONCILIATION]
    )
    return warehouse.read("reconciliations").drop("run_date")


def checks_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build every model and return the severity and result of all 56 checks."""
    warehouse = Warehouse.scratch(spark)
    build.build(Models.read(spark, data_dir, settings), warehouse)
    return warehouse.read("check_results").select(
        "model", "column_name", "check_name", "severity", "failures", "status"
    )


def checks_failing_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build every model and return the rows that fail each check, with the offending values."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    build.write_marts(models, warehouse, rebuild=True)
    build.list_failures(models, warehouse)
    return warehouse.read("failing_rows").drop("tested", "run_date")


def profile_raw_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile every column of the raw students, payments and lessons: nulls, range and mode."""
    models = Models.read(spark, data_dir, settings)
    profiles = (
        source_audits.profile_columns(models.raw(table)).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table in ("raw_students", "raw_payments", "raw_lessons")
    )
    return reduce(DataFrame.union, profiles)


def staging_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine the rows that staging rejects, and account for every ingested row."""
    return quarantine_rejects(
        Models.read(spark, data_dir, settings), Warehouse.scratch(spark)
    )


def repeated_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the duplicate keys in staging, flagging those whose rows conflict."""
    models = Models.read(spark, data_dir, settings)
    duplicates = {
        "raw_students": source_audits.find_duplicate_keys(
            models.stg_students, "student_id"
        ),
        "raw_payments": source_audits.find_duplicate_keys(
            models.stg_payments, "payment_id"
        ),
        "raw_lessons": source_audits.find_duplicate_keys(
            models.stg_lessons, "lesson_id"
        ),
    }
    labelled_dfs = (
        df.selectExpr(f"'{table}' AS table_name", "*")
        for table, df in duplicates.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def unknown_students(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return student IDs that have payments or lessons but no student record."""
    models = Models.read(spark, data_dir, settings)
    return source_audits.find_unknown_students(
        models.stg_students, models.payments, models.stg_lessons
    )


def overbooked_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return overbooked payments, with the unpaid hours and the first lesson over the limit."""
    models = Models.read(spark, data_dir, settings)
    return cycle_audits.find_overbooked_payments(
        models.used(models.cycles), models.stg_lessons
    )


def overlapping_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return payments made during the previous cycle, with the double-counted hours."""
    models = Models.read(spark, data_dir, settings)
    return cycle_audits.find_overlapping_cycles(
        models.cycles, models.lesson_days, settings
    )


def uncovered_lessons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise lessons not covered by any paid cycle, by month and cause."""
    models = Models.read(spark, data_dir, settings)
    return cycle_audits.summarise_uncovered_lessons(models.cycles, models.lesson_days)


def fact_snapshot_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build both fact tables and return payments whose booked hours differ between them."""
    warehouse = Warehouse.scratch(spark)
    update_facts(Models.read(spark, data_dir, settings), warehouse)
    snapshots = warehouse.read(DAILY_FACT)
    with tune_shuffle_for_snapshots(snapshots):
        return materialise(
            fact_audits.find_snapshot_mismatches(
                warehouse.read(PAYMENT_FACT), snapshots
            )
        )


def stale_rows_after_outage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days_since_run: int = 7,
) -> DataFrame:
    """Return payment fact rows outside the lookback window left stale or missing by missed runs."""
    models = Models.read(spark, data_dir, settings).on(settings.as_of)
    last_run = settings.days_ago(days_since_run)
    return fact_audits.find_stale_payments_after_outage(
        models.cycles, models.stg_lessons, settings, last_run
    )


def lookback_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the share of closed cycles finalised correctly by daily merges, by lookback length."""
    models = Models.read(spark, data_dir, settings)
    return fact_audits.lookback_coverage(models.cycles, models.stg_lessons, settings)


def _run_schema_checks(layer: str, models: Models, warehouse: Warehouse) -> DataFrame:
    CheckRunner(models, warehouse).run(build.LAYERS[layer], [SCHEMA])
    check_results = warehouse.read("check_results")
    return check_results.select(
        "model", "column_name", "check_name", "failures", "status"
    )
