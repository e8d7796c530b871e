"""Maintain the append-only revenue journal."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.dates import on_or_after, within
from unspent.functions.numbers import sum_or_zero
from unspent.models.graph import Models
from unspent.operators.lookup import prefilter_by_keys
from unspent.reports.finance import POSTING_CONDITION, build_journal_entries
from unspent.sources.table import Table
from unspent.sources.warehouse import Warehouse


def post_revenue(models: Models, warehouse: Warehouse) -> None:
    """Append entries to ``revenue_journal`` from its last run through the as-of date.

    Posted dates are closed. Late-arriving rows for those dates are posted on the first open day.
    """
    table = warehouse.table("revenue_journal")
    as_of = models.settings.as_of
    if as_of <= table.noted_date("posted_through"):
        return
    models = models.on(as_of)
    entries = (
        _get_unposted_entries(models, table) if table.exists else _build_entries(models)
    )
    table.append(entries, notes={"posted_through": str(as_of)})


def _build_entries(models: Models) -> DataFrame:
    return build_journal_entries(models.cycles, models.stg_lessons, models.settings)


def _get_unposted_entries(models: Models, table: Table) -> DataFrame:
    """Return expected minus posted entries for students with new data or a newly closed cycle."""
    settings = models.settings
    posted_through = table.noted_date("posted_through")
    is_new = on_or_after("load_date", posted_through)
    start_bounds = (
        settings.first_start_covering(day) for day in (posted_through, settings.as_of)
    )
    affected_students = (
        models.stg_payments.filter(
            f"{is_new} OR {within('payment_date', *start_bounds)}"
        )
        .select("student_id")
        .union(models.stg_lessons.filter(is_new).select("student_id"))
    )
    expected = _build_entries(models.of_students(affected_students)).withColumn(
        "sign", F.lit(1)
    )
    posted = prefilter_by_keys(table.read(), affected_students).withColumn(
        "sign", F.lit(-1)
    )
    first_open_day = F.lit(posted_through + timedelta(days=1))
    is_recognition = "sum(IF(entry_type = 'recognition', sign, 0)) > 0"
    return (
        expected.unionByName(posted)
        .withColumn("posting_date", F.greatest("posting_date", first_open_day))
        .groupBy("payment_id", "posting_date", "close_date", "student_id")
        .agg(
            F.expr(f"IF({is_recognition}, 'recognition', 'adjustment') AS entry_type"),
            *(
                sum_or_zero(f"sign * {name}").alias(name)
                for name in ("commission_usd", "breakage_usd")
            ),
        )
        .filter(POSTING_CONDITION)
        .select(*table.read([]).columns)
    )
