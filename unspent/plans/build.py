"""Full build and daily incremental refresh."""

from collections.abc import Collection
from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.functions.numbers import sum_or_zero, round_to_two_places
from unspent.models.graph import Models
from unspent.plans.checks import CheckRunner, CheckReport
from unspent.plans.facts import (
    DAILY_FACT,
    PAYMENT_FACT,
    validate_run_order,
    update_facts,
)
from unspent.plans.load import load_csv
from unspent.plans.rate_memory import invalidate_rate_cache
from unspent.plans.sizing import tune_shuffle_for_history
from unspent.plans.summary import SUMMARY_TABLE, update_summary
from unspent.plans.tables import (
    VIEWS,
    create_view,
    update_facts_from_stored_cycles,
    write_student_dimension,
)
from unspent.session import run_concurrently, small_splits
from unspent.settings import DEFAULTS, Settings
from unspent.sources.csv import DATASETS
from unspent.sources.warehouse import Warehouse

LAYERS = {
    "staging": ("stg_students", "stg_payments", "stg_lessons"),
    "cycles": ("payment_cycles",),
    "marts": ("dim_students", PAYMENT_FACT, DAILY_FACT),
}
ALL_LAYERS = tuple(LAYERS)


def build_from_csv(
    spark: SparkSession,
    csv_folder: str,
    warehouse_folder: str,
    settings: Settings = DEFAULTS,
    layers: Collection[str] = ALL_LAYERS,
) -> CheckReport:
    """Load the three CSV datasets into raw tables, then run :func:`build` on them."""
    warehouse = Warehouse(spark, warehouse_folder)
    invalidate_rate_cache(warehouse)
    load_tasks = [
        partial(load_csv, warehouse, csv_folder, name, settings.as_of)
        for name in DATASETS
    ]
    with small_splits(spark, "16m"):
        run_concurrently(spark, *load_tasks)
    return build(Models(warehouse.read, settings), warehouse, layers)


def build(
    models: Models, warehouse: Warehouse, layers: Collection[str] = ALL_LAYERS
) -> CheckReport:
    """Rebuild and validate the models in the given layers. Failed checks do not roll back writes."""
    for name in _get_layer_models(layers):
        if name in VIEWS:
            create_view(models, name)
    if "marts" in layers:
        write_marts(models, warehouse, rebuild=True)
    return check(models, warehouse, layers)


def check(
    models: Models, warehouse: Warehouse, layers: Collection[str] = ALL_LAYERS
) -> CheckReport:
    """Run the checks for the given layers and store the results, without building any models."""
    with tune_shuffle_for_history(models) if "staging" in layers else nullcontext():
        return CheckRunner(models, warehouse).run(_get_layer_models(layers))


def list_failures(models: Models, warehouse: Warehouse) -> None:
    """Run all checks and overwrite the ``failing_rows`` table with the rows that failed."""
    report = check(models, warehouse)
    with tune_shuffle_for_history(models):
        CheckRunner(models, warehouse).store_failing_rows(report)


def refresh(
    models: Models, warehouse: Warehouse, *, stored_cycles: bool = False
) -> CheckReport:
    """Run the daily incremental refresh.

    Overwrites the dimension, updates the fact and summary tables, runs checks and logs the run.
    Only rows ingested by the as-of date are visible. Dates must be processed in order; a date
    before the latest run is rejected. Each step commits atomically and is safe to retry.

    Args:
        stored_cycles: Materialise the cycles as a table and derive both fact tables from it.
    """
    run_date = models.settings.as_of
    models = models.on(run_date)
    validate_run_order(warehouse.table(PAYMENT_FACT), models.settings)
    update_fn = update_facts_from_stored_cycles if stored_cycles else update_facts
    run_concurrently(
        warehouse.spark,
        partial(write_student_dimension, models, warehouse),
        partial(update_fn, models, warehouse),
    )
    update_summary(warehouse)

    run_log = warehouse.table("run_log")
    totals = _compute_mart_totals(warehouse).select(
        F.lit(run_date).alias("run_date"), "*"
    )
    report, _ = run_concurrently(
        warehouse.spark,
        partial(check, models, warehouse),
        partial(
            run_log.replace, run_log.partitions_between(run_date, run_date), totals
        ),
    )
    return report


def write_marts(models: Models, warehouse: Warehouse, *, rebuild: bool) -> None:
    """Overwrite the dimension and rebuild or incrementally update both fact tables."""
    with tune_shuffle_for_history(models):
        run_concurrently(
            warehouse.spark,
            partial(write_student_dimension, models, warehouse),
            partial(update_facts, models, warehouse, rebuild=rebuild),
        )


def get_row_counts(models: Models, warehouse: Warehouse) -> DataFrame:
    """Return the row count of every raw table, view and mart after a build."""
    tables = {f"raw_{name}": models.raw(f"raw_{name}") for name in DATASETS}
    tables |= {name: getattr(models, name) for name in VIEWS}
    tables |= {name: warehouse.read(name) for name in LAYERS["marts"]}
    counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def _get_layer_models(layers: Collection[str]) -> list[str]:
    return [name for layer in layers for name in LAYERS[layer]]


def _compute_mart_totals(warehouse: Warehouse) -> DataFrame:
    def compute_totals(
        name: str, source_table: str, row_count_expr: str, hours: Column
    ) -> DataFrame:
        return warehouse.read(source_table).agg(
            F.lit(name).alias("table_name"),
            F.expr(f"coalesce(sum({row_count_expr}), 0) AS row_count"),
            hours.alias("booked_hours"),
        )

    return (
        compute_totals("dim_students", "dim_students", "1", round_to_two_places("NULL"))
        .union(
            compute_totals(
                PAYMENT_FACT, PAYMENT_FACT, "1", sum_or_zero("hours_booked_so_far")
            )
        )
        .union(
            compute_totals(
                DAILY_FACT, SUMMARY_TABLE, "payments", sum_or_zero("hours_booked")
            )
        )
    )
