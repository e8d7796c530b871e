"""Tests for streaming jobs, replaying each micro-batch to simulate crash recovery."""

from collections.abc import Callable
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    TODAY,
    day,
    lesson,
    payment,
    collect_sorted_rows,
    make_student,
    update,
    write_rows,
)
from unspent import Models
from unspent.queries.streams import stream_overbooking_alerts
from unspent.settings import DEFAULTS
from unspent.sources import csv
from unspent.sources.raw import stream_raw
from unspent.streaming import ingest, monitors, usage
from unspent.streaming.batches import StreamingJob


def crash_and_resume(job: StreamingJob) -> None:
    """Fail a job after its writes but before Spark commits the batch, then restart it."""

    def apply_batch_and_fail(batch_df, batch):
        job.apply_batch(batch_df, batch)
        raise RuntimeError("killed for the test")

    with pytest.raises(StreamingQueryException, match="killed for the test"):
        StreamingJob(
            job.name, job.warehouse, job.rows, apply_batch_and_fail
        ).start().awaitTermination()
    job.start().awaitTermination()


@pytest.fixture
def arriving(spark, tmp_path) -> Callable:
    def create_stream(table: str):
        (tmp_path / f"{table}.parquet").mkdir()
        return stream_raw(spark, str(tmp_path), table)

    return create_stream


@pytest.fixture
def deliver(tmp_path) -> Callable:
    def write_and_process(job: StreamingJob, **tables: list[tuple]) -> None:
        for table, rows in tables.items():
            write_rows(tmp_path / f"{table}.parquet" / uuid4().hex, table, rows)
        crash_and_resume(job)

    return write_and_process


def test_csv_files_are_ingested_exactly_once_and_feed_models(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ingest.land_csv(csv.stream_lines(spark, str(landing_dir)), warehouse, TODAY)

    # All lines, including the malformed one, are synthetic.
    (landing_dir / "payments_1.csv").write_text(
        "1,7,2026-01-05 10:00:00,8,10\n\n2,7,2026-01\n"
    )
    crash_and_resume(job)
    (landing_dir / "lessons_1.csv").write_text("1,7,2026-01-06 10:00:00,1.5\n" * 2)
    crash_and_resume(job)

    load_log = [
        (Path(name).name, *counts)
        for _, name, *counts in collect_sorted_rows(ingest.read_load_log(warehouse))
    ]
    assert load_log == [("lessons_1.csv", 2, 0, 0), ("payments_1.csv", 1, 1, 1)]
    assert collect_sorted_rows(warehouse.read("malformed_payments"), "line") == [
        ("2,7,2026-01",)
    ]
    models = Models(warehouse.read)
    assert collect_sorted_rows(models.settled(models.cycles), "breakage_usd") == [(50,)]


def test_lesson_ingest_drops_late_duplicates_but_keeps_conflicting_rows(
    arriving, deliver, warehouse
):
    job = ingest.ingest_lessons(arriving("raw_lessons"), warehouse)

    deliver(
        job, raw_lessons=[lesson(1, 7, -300), lesson(1, 7, -300), lesson(2, 7, 0, "0")]
    )
    deliver(job, raw_lessons=[lesson(1, 7, -300, loaded=0), lesson(1, 7, -300, "2")])

    assert collect_sorted_rows(
        warehouse.read("live_lessons"), "lesson_id", "hours_booked"
    ) == [(1, 1), (1, 2)]


def test_student_upsert_ignores_stale_updates(arriving, deliver, warehouse):
    job = ingest.upsert_students(arriving("raw_student_updates"), warehouse)

    deliver(
        job, raw_student_updates=[update(5, 7, -10, " FR "), update(6, 8, -10, "DE")]
    )
    deliver(job, raw_student_updates=[update(9, 7, -11, "ES"), update(7, 8, -10, None)])

    current_rows = collect_sorted_rows(
        warehouse.read("live_students"), "student_id", "update_id", "country_code"
    )
    assert current_rows == [(7, 5, "fr"), (8, 7, None)]


def test_booking_totals_accumulate_across_batches(
    arriving, deliver, warehouse, models_of
):
    students_df = models_of(students=[make_student(7)]).students
    job = usage.count_bookings(arriving("raw_lessons"), students_df, warehouse)

    deliver(job, raw_lessons=[lesson(1, 7, -90), lesson(2, 8, -90)])
    deliver(job, raw_lessons=[lesson(3, 9, -90, "2", loaded=0)])

    assert collect_sorted_rows(warehouse.read("live_daily_bookings")) == [
        (day(-90), None, 2, 3, 1),
        (day(-90), "us", 1, 1, 0),
    ]


def test_overbooking_alert_fires_once_in_batch_that_exceeds_plan(
    arriving, deliver, warehouse, models_of
):
    cycles_df = models_of([payment(1, 7, -20, 4), payment(2, 7, -15, 6)]).cycles
    job = monitors.alert_overbooking(
        arriving("raw_lessons"), cycles_df, warehouse, DEFAULTS
    )

    def read_alerts() -> list[tuple]:
        return collect_sorted_rows(
            warehouse.read("overbooking_alerts"), "payment_id", "hours_at_alert"
        )

    deliver(job, raw_lessons=[lesson(1, 7, -10, "6")])
    assert read_alerts() == [(1, 6)]
    deliver(job, raw_lessons=[lesson(2, 7, -12)])
    assert read_alerts() == [(1, 6), (2, 7)]


def test_late_arriving_lesson_corrects_realised_breakage(
    arriving, deliver, warehouse, models_of
):
    cycles_df = models_of(
        [payment(1, 7, -57), payment(2, 8, -57), payment(3, 7, -5)]
    ).cycles
    job = monitors.track_realised_breakage(
        arriving("raw_lessons"), cycles_df, warehouse, DEFAULTS
    )

    deliver(job, raw_lessons=[lesson(1, 7, -50, "2", loaded=-30)])
    assert collect_sorted_rows(warehouse.read("live_realised_breakage")) == [
        (day(-30), 2, 140, 0)
    ]
    deliver(job, raw_lessons=[lesson(2, 7, -50, "12", loaded=-29)])
    assert collect_sorted_rows(warehouse.read("live_realised_breakage")) == [
        (day(-30), 2, 80, -60)
    ]


def test_cycles_closed_or_added_between_runs_include_earlier_lessons(
    arriving, deliver, warehouse, models_of
):
    lesson_stream = arriving("raw_lessons")
    payments = [payment(1, 7, -26), payment(2, 8, -57)]

    def build_job(*new_payments: tuple, as_of) -> StreamingJob:
        models = models_of([*payments, *new_payments], as_of=as_of)
        return monitors.track_realised_breakage(
            lesson_stream, models.cycles, warehouse, models.settings
        )

    deliver(
        build_job(as_of=TODAY),
        raw_lessons=[lesson(1, 7, -20, "4"), lesson(2, 9, -50, "6")],
    )
    assert collect_sorted_rows(warehouse.read("live_realised_breakage")) == [
        (day(-30), 1, 80, 0)
    ]

    deliver(build_job(payment(3, 9, -57), as_of=day(1)), raw_lessons=[lesson(3, 7, 1)])
    assert collect_sorted_rows(warehouse.read("live_realised_breakage")) == [
        (day(-30), 2, 100, 0),
        (day(1), 1, 30, 0),
    ]


def test_payment_added_between_runs_triggers_alert_for_earlier_lessons(
    arriving, deliver, warehouse, models_of
):
    lesson_stream = arriving("raw_lessons")
    existing_payment = payment(1, 7, -20, 4)

    def build_job(*payments: tuple) -> StreamingJob:
        return monitors.alert_overbooking(
            lesson_stream, models_of(payments).cycles, warehouse, DEFAULTS
        )

    deliver(
        build_job(existing_payment),
        raw_lessons=[lesson(1, 7, -10, "5"), lesson(2, 8, -10, "7")],
    )
    build_job(existing_payment, payment(2, 8, -20, 6)).start().awaitTermination()

    alerts = collect_sorted_rows(
        warehouse.read("overbooking_alerts"), "payment_id", "hours_at_alert"
    )
    assert alerts == [(1, 5), (2, 7)]


def test_new_checkpoint_is_rejected_to_prevent_data_loss(arriving, deliver, warehouse):
    job = ingest.ingest_lessons(arriving("raw_lessons"), warehouse)
    deliver(job, raw_lessons=[lesson(1, 7, 0)])

    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        replace(job, name="elsewhere").start().awaitTermination()


def test_backlog_is_processed_in_bounded_batches(spark, warehouse, tmp_path):
    for n in range(3):
        write_rows(
            tmp_path / f"raw_lessons.parquet/{n}", "raw_lessons", [lesson(n, 7, 0)]
        )
    lesson_stream = stream_raw(spark, str(tmp_path), "raw_lessons", batch_bytes=1)

    ingest.ingest_lessons(lesson_stream, warehouse).start().awaitTermination()

    assert (
        warehouse.table("live_lessons").version
        == warehouse.read("live_lessons").count()
        == 3
    )


def test_usage_is_recomputed_when_earliest_payment_version_arrives_last(
    arriving, deliver, warehouse
):
    streams = arriving("raw_payments"), arriving("raw_lessons")
    job = usage.track_cycle_usage(*streams, warehouse, DEFAULTS)

    def read_usage() -> list[tuple]:
        columns = "student_id", "cycle_start", "hours_booked_so_far", "hours_remaining"
        return collect_sorted_rows(warehouse.read("live_cycle_usage"), *columns)

    deliver(job, raw_lessons=[lesson(1, 7, -9), lesson(2, 8, -99, "2")])
    assert read_usage() == []
    deliver(job, raw_payments=[payment(1, 7, -10, loaded=-5)])
    assert read_usage() == [(7, day(-10), 1, 7)]
    deliver(
        job,
        raw_payments=[payment(1, 8, -100, loaded=-6)],
        raw_lessons=[lesson(3, 8, -73)],
    )
    assert read_usage() == [(8, day(-100), 3, 5)]
