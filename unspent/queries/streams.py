"""Queries that replay the raw history through streaming jobs in three batches, with restarts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from unspent.models.graph import Models
from unspent.settings import DEFAULTS, Settings
from unspent.sources.archive import read_archive
from unspent.sources.raw import read_raw
from unspent.sources.scratch import materialise
from unspent.sources.warehouse import Warehouse
from unspent.streaming import ingest, monitors, usage
from unspent.streaming.replay import split_by_hash, split_by_load_date, replay


def stream_csv_landing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load CSV exports into the raw tables as they land, and return the load log."""
    warehouse = Warehouse.scratch(spark)
    lines = read_archive(spark, data_dir).withColumnRenamed("line_id", "position")
    job = partial(ingest.land_csv, warehouse=warehouse, load_date=settings.as_of)
    replay(job, [lines], split_by_hash(3, "file_name"))
    return ingest.read_load_log(warehouse)


def stream_lesson_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest and return valid lessons, deduplicated across deliveries."""
    warehouse = Warehouse.scratch(spark)
    job = partial(ingest.ingest_lessons, warehouse=warehouse)
    replay(
        job,
        [read_raw(spark, data_dir, "raw_lessons")],
        _build_delivery_filters(settings),
    )
    return warehouse.read("live_lessons")


def stream_student_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert and return each student's latest profile update, regardless of arrival order."""
    warehouse = Warehouse.scratch(spark)
    job = partial(ingest.upsert_students, warehouse=warehouse)
    replay(
        job,
        [read_raw(spark, data_dir, "raw_student_updates")],
        _build_delivery_filters(settings),
    )
    return warehouse.read("live_students")


def stream_daily_bookings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return streaming totals of lessons and hours by date and country."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    students = materialise(models.students.select("student_id", "country_code"))
    job = partial(usage.count_bookings, students=students, warehouse=warehouse)
    replay(job, [models.raw("raw_lessons")], _build_delivery_filters(settings))
    return warehouse.read("live_daily_bookings")


def stream_cycle_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each plan's booked and remaining hours from the payment and lesson streams."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    job = partial(usage.track_cycle_usage, warehouse=warehouse, settings=settings)
    replay(
        job,
        [models.raw("raw_payments"), models.raw("raw_lessons")],
        _build_delivery_filters(settings),
    )
    return warehouse.read("live_cycle_usage").select(
        "payment_id",
        "student_id",
        "cycle_start",
        "hours_booked_so_far",
        "lessons_count",
        "hours_remaining",
    )


def stream_overbooking_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one alert per overbooked plan, raised when incoming lessons first exceed its hours."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    cycles = materialise(models.cycles)
    job = partial(
        monitors.alert_overbooking,
        cycles=cycles,
        warehouse=warehouse,
        settings=settings,
    )
    replay(job, [models.raw("raw_lessons")], _build_delivery_filters(settings))
    return warehouse.read("overbooking_alerts")


def stream_realised_breakage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return realised breakage by close date, corrected for late-arriving lessons."""
    models = Models.read(spark, data_dir, settings)
    warehouse = Warehouse.scratch(spark)
    cycles = materialise(models.cycles)
    job = partial(
        monitors.track_realised_breakage,
        cycles=cycles,
        warehouse=warehouse,
        settings=settings,
    )
    replay(job, [models.raw("raw_lessons")], _build_delivery_filters(settings))
    return warehouse.read("live_realised_breakage")


def _build_delivery_filters(settings: Settings) -> list[Column]:
    """Build load-date filters for three batches, split 60 and 7 days before the as-of date."""
    return split_by_load_date(settings.days_ago(60), settings.days_ago(7))
