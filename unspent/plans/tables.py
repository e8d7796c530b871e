"""Create views and maintain the tables other than the two main facts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from unspent.functions.dates import on_or_after
from unspent.models.graph import Models
from unspent.models.lessons import build_lesson_fact
from unspent.models.staging import INGESTION_COLUMNS
from unspent.models.stored_cycles import STORED_CYCLE_COLUMNS, StoredCycleModels
from unspent.models.students import build_attribute_history, get_current_attributes
from unspent.operators.lookup import prefilter_by_keys
from unspent.plans.facts import (
    merge_payments,
    validate_run_order,
    build_run_metadata,
    update_facts,
)
from unspent.sources.raw import STUDENT_ATTRIBUTES
from unspent.sources.scratch import temporary
from unspent.sources.table import Table
from unspent.sources.warehouse import VERSIONED_TABLES, Warehouse

VIEWS = ("stg_students", "stg_payments", "stg_lessons", "payment_cycles")


def create_view(models: Models, name: str) -> DataFrame:
    """Register one of :data:`VIEWS` as a temporary view and return its DataFrame."""
    view = getattr(models, name).drop(*INGESTION_COLUMNS)
    view.createOrReplaceTempView(name)
    return view


def write_student_dimension(models: Models, warehouse: Warehouse) -> None:
    """Overwrite ``dim_students``."""
    warehouse.table("dim_students").overwrite(models.dim_students)


def write_student_history(models: Models, warehouse: Warehouse) -> None:
    """Overwrite ``dim_students_history``."""
    history = build_attribute_history(models.students, models.stg_student_updates)
    warehouse.table("dim_students_history").overwrite(history)


def write_lesson_fact(models: Models, warehouse: Warehouse) -> None:
    """Overwrite ``fct_lessons``."""
    warehouse.table("fct_lessons").overwrite(
        build_lesson_fact(models.stg_lessons, models.cycles)
    )


def merge_payment_cycles(models: Models, warehouse: Warehouse) -> None:
    """Upsert recent cycles into ``payment_cycles``, numbering them over the full history."""
    _merge_recent(models, warehouse.table("payment_cycles"), STORED_CYCLE_COLUMNS)


def update_facts_from_stored_cycles(models: Models, warehouse: Warehouse) -> None:
    """Upsert into the ``payment_cycles`` table, then update both facts from it."""
    merge_payment_cycles(models, warehouse)
    update_facts(StoredCycleModels(models, warehouse.read("payment_cycles")), warehouse)


def merge_payment_attributes(models: Models, warehouse: Warehouse) -> None:
    """Maintain ``payment_attributes``: student attributes as of each payment's first run.

    ``fct_payments`` freezes the same columns; this table provides them without joining lessons.
    """
    columns = [
        "payment_id",
        "student_id",
        "cycle_start",
        "cycle_status",
        "student_type",
        "cycle_number",
        *STUDENT_ATTRIBUTES,
        "total_payments",
        "lifecycle_stage",
    ]
    _merge_recent(
        models, warehouse.table("payment_attributes"), columns, update=["cycle_status"]
    )


def merge_changed_students(models: Models, warehouse: Warehouse) -> None:
    """Upsert new students and those with changed attributes into ``dim_students_current``.

    Only students with rows loaded since the last run are compared.
    """
    table_name = "dim_students_current"
    settings = models.settings
    table = warehouse.table(table_name)
    versioned = VERSIONED_TABLES[table_name]
    validate_run_order(table, settings)
    as_of_sql = f"DATE '{settings.as_of}'"
    attributes_sql = f"struct({', '.join(STUDENT_ATTRIBUTES)})"
    if table.exists:
        loaded_ids = (
            models.raw("raw_students")
            .unionByName(models.raw("raw_student_updates"), allowMissingColumns=True)
            .filter(on_or_after("load_date", table.noted_date("last_run")))
            .select("student_id")
        )
        models = models.of_students(loaded_ids)
        existing = versioned.current(
            prefilter_by_keys(table.read(), loaded_ids)
        ).selectExpr(
            "student_id", "first_run", "rewrites", f"{attributes_sql} AS stored"
        )
        changed = (
            get_current_attributes(models.students, models.stg_student_updates)
            .join(existing, "student_id", "left")
            .filter(f"stored IS DISTINCT FROM {attributes_sql}")
        )
    else:
        changed = get_current_attributes(
            models.students, models.stg_student_updates
        ).selectExpr("*", "NULL AS first_run", "CAST(NULL AS INT) AS rewrites")
    updates = changed.selectExpr(
        "student_id",
        *STUDENT_ATTRIBUTES,
        f"coalesce(first_run, {as_of_sql}) AS first_run",
        f"{as_of_sql} AS changed_run",
        "coalesce(rewrites + 1, 0) AS rewrites",
    )
    versioned.upsert(table, updates, notes=build_run_metadata(settings))


def _merge_recent(
    models: Models,
    table: Table,
    columns: Collection[str],
    update: Collection[str] | None = None,
) -> None:
    """Write all cycles on the first run; on later runs, upsert those in the lookback window."""
    settings = models.settings
    update = update or columns
    if not table.exists:
        merge_payments(
            table, models.profiled_cycles.select(*columns), settings, date.min, update
        )
        return
    since = settings.lookback_start
    with temporary(models.profiled_since(since).select(*columns)) as recent_cycles:
        merge_payments(table, recent_cycles, settings, since, update)
