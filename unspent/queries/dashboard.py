"""Dashboard datasets, computed directly from the raw tables or published from the fact tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from unspent.models.cycles import with_payment_history
from unspent.models.graph import Models
from unspent.plans.build import write_marts
from unspent.plans.publish import publish_dashboard, read_dashboard
from unspent.reports import dashboard, segments
from unspent.settings import DEFAULTS, Settings
from unspent.sources.warehouse import Warehouse


def report_headline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return expected, confirmed and outstanding breakage, its rate, commission and revenue."""
    return dashboard.compute_headline_metrics(
        Models.read(spark, data_dir, settings).valued_payments()
    )


def report_realised_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily realised breakage and its seven-day moving average over the reporting period."""
    models = Models.read(spark, data_dir, settings)
    closed_cycles = models.settled(
        models.cycles, settings.first_start_covering(settings.report_start)
    )
    return dashboard.compute_daily_realised_breakage(closed_cycles, settings)


def report_outstanding_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily open cycle counts and estimated breakage over the reporting period."""
    snapshots = Models.read(spark, data_dir, settings).valued_days(
        settings.report_start
    )
    return dashboard.outstanding_daily(snapshots, settings)


def report_convergence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean breakage estimate by day in cycle."""
    return dashboard.compute_convergence(
        Models.read(spark, data_dir, settings).valued_days()
    )


def report_by_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return mean booked and unused hours by plan size."""
    models = Models.read(spark, data_dir, settings)
    return dashboard.by_plan(models.settled(models.cycles))


def report_by_student_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the breakage rate by student type (new or returning)."""
    models = Models.read(spark, data_dir, settings)
    return dashboard.summarise_by_segment(
        models.settled(with_payment_history(models.cycles)), "student_type"
    )


def report_by_cycle_number(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the breakage rate for students' first, second, third and later cycles."""
    models = Models.read(spark, data_dir, settings)
    return dashboard.summarise_by_cycle_number(
        models.settled(with_payment_history(models.cycles))
    )


def report_by_persona(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The breakage rate of each persona."""
    models = Models.read(spark, data_dir, settings)
    return segments.summarise_by_attribute(
        models.settled(models.cycles), models.students, "persona"
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the marts, publish all eight datasets together, and return every published metric.

    Each value is identified by its ``dataset``, row ``label`` and ``measure``.
    """
    models = Models.read(spark, data_dir, settings).on(settings.as_of)
    warehouse = Warehouse.scratch(spark)
    write_marts(models, warehouse, rebuild=False)
    publish_dashboard(models, warehouse)
    return reduce(
        DataFrame.union,
        (_unpivot_metrics(*item) for item in read_dashboard(warehouse).items()),
    )


def _unpivot_metrics(name: str, dataset: DataFrame) -> DataFrame:
    label, *measures = (
        ["'total'", *dataset.columns] if name == "headline" else dataset.columns
    )
    return dataset.selectExpr(
        f"'{name}' AS dataset",
        f"CAST({label} AS STRING) AS label",
        *[f"CAST({measure} AS DECIMAL(18, 2)) AS {measure}" for measure in measures],
    ).unpivot(["dataset", "label"], measures, "measure", "value")
