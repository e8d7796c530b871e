"""Streaming ingestion of CSV files, lessons and student profile updates."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.models.staging import (
    get_latest_updates,
    stage_lessons,
    stage_student_updates,
)
from unspent.operators.lookup import prefilter_by_keys
from unspent.session import run_concurrently
from unspent.sources import csv
from unspent.sources.raw import COLUMNS
from unspent.sources.scratch import temporary
from unspent.sources.table import MicroBatch
from unspent.sources.warehouse import VERSIONED_TABLES, Warehouse
from unspent.streaming.batches import StreamingJob

_OUTCOMES = ("loaded", "malformed", "skipped")


def land_csv(
    lines: DataFrame, warehouse: Warehouse, load_date: date | None = None
) -> StreamingJob:
    """Build a job that appends valid CSV lines to ``raw_*`` and malformed ones to ``malformed_*``.

    Line counts per file are recorded in ``load_log``.

    Args:
        lines: A stream of lines, as returned by :func:`unspent.sources.csv.stream_lines`.
        load_date: The load date to record. Defaults to the date each line is processed.
    """
    load_date_col = F.lit(load_date) if load_date else F.current_date()
    counts = [
        F.expr(f"count_if(outcome = '{name}') AS {name}_lines") for name in _OUTCOMES
    ]

    def apply_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        datasets = (
            csv.parse_lines(batch_df.filter(f"dataset = '{d}'"), d)
            for d in csv.DATASETS
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), datasets
        )
        with temporary(combined) as parsed:
            outputs = {
                "load_log": parsed.groupBy("dataset", "source_line.file_name").agg(
                    *counts
                )
            }
            for dataset in csv.DATASETS:
                outputs[f"raw_{dataset}"] = csv.get_valid_rows(
                    parsed, dataset, load_date_col
                )
                outputs[f"malformed_{dataset}"] = csv.get_malformed_lines(
                    parsed, dataset
                )
            append_tasks = [
                partial(warehouse.table(name).append, df, clustered=True, batch=batch)
                for name, df in outputs.items()
            ]
            run_concurrently(warehouse.spark, *append_tasks)

    return StreamingJob("land_csv", warehouse, lines, apply_batch)


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return loaded, malformed and skipped line counts per file processed by :func:`land_csv`."""
    sums = [F.sum(f"{name}_lines").alias(f"{name}_lines") for name in _OUTCOMES]
    return warehouse.read("load_log").groupBy("dataset", "file_name").agg(*sums)


def ingest_lessons(raw_lessons: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Build a job that deduplicates valid lessons and appends them to ``live_lessons``.

    Duplicates are dropped however late they arrive. A duplicate has the same booking date as the
    original, so only the batch's monthly partitions are scanned, and their rows are prefiltered by
    the batch's lesson IDs before the shuffle.
    """
    dedup_columns = list(COLUMNS["raw_lessons"])

    def apply_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = warehouse.table("live_lessons")
        new_lessons = batch_df.distinct()
        if partitions := table.partitions_for(batch_df):
            existing = prefilter_by_keys(
                table.read(partitions), batch_df.select("lesson_id")
            )
            new_lessons = new_lessons.join(existing, dedup_columns, "left_anti")
        table.append(new_lessons, batch=batch)

    lessons = stage_lessons(raw_lessons).select(*dedup_columns, "booking_date")
    return StreamingJob("ingest_lessons", warehouse, lessons, apply_batch)


def upsert_students(raw_updates: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Build a job that upserts each student's latest profile update into ``live_students``.

    The table is merge-on-read: batches append without reading it, and readers select the latest
    record per student, so an older update never replaces a newer one.
    """

    def apply_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = warehouse.table("live_students")
        VERSIONED_TABLES["live_students"].upsert(
            table, get_latest_updates(batch_df), batch=batch
        )

    updates = stage_student_updates(raw_updates)
    return StreamingJob("upsert_students", warehouse, updates, apply_batch)
