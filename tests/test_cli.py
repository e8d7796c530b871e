"""End-to-end CLI tests, from CSV ingestion to dashboard publishing. All inputs are synthetic."""

import pytest

from tests.support import (
    lesson,
    payment,
    collect_sorted_rows,
    make_student,
    update,
    write_rows,
    write_tables,
)
from unspent.cli import main
from unspent.plans.publish import read_dashboard


def test_build_refresh_and_publish(spark, warehouse, tmp_path, capsys):
    csv_dir = tmp_path / "exports"
    csv_dir.mkdir()
    (csv_dir / "students.csv").write_text(
        "7,2026-01-01 09:00:00,US,Paid,relocator,english\n"
    )
    (csv_dir / "payments.csv").write_text(
        "1,7,2025-12-08 10:00:00,4,5\n2,7,2026-01-05 10:00:00,8,10\n"
    )
    (csv_dir / "lessons.csv").write_text("1,7,2026-01-06 10:00:00,6\n")
    warehouse_args = ["--warehouse", warehouse.path]

    assert (
        main(["build", "--csv", str(csv_dir), *warehouse_args, "--as-of", "2026-01-31"])
        == 0
    )
    assert capsys.readouterr().out == "56 checks: 0 failed, 0 warned\n"
    assert collect_sorted_rows(warehouse.read("fct_payments"), "cycle_status") == [
        ("closed",),
        ("open",),
    ]

    assert main(["refresh", *warehouse_args, "--as-of", "2026-02-01"]) == 0
    assert (
        main(["run", "publish-dashboard", *warehouse_args, "--as-of", "2026-02-01"])
        == 0
    )
    assert collect_sorted_rows(read_dashboard(warehouse)["headline"]) == [
        (40, 40, 0, 2, 0, 40, 12, 52)
    ]

    assert (
        main(["check", *warehouse_args, "--layers", "cycles", "--as-of", "2026-01-04"])
        == 1
    )
    assert "FAIL payment_cycles.days_elapsed non_negative: 1" in capsys.readouterr().out

    revenue_sql = "SELECT sum(total_revenue_usd) FROM fct_payments JOIN stg_students USING (student_id)"
    assert main(["sql", revenue_sql, *warehouse_args]) == 0
    assert "|52.00" in capsys.readouterr().out

    assert main(["compact", *warehouse_args]) == 0
    assert main(["obsolete", *warehouse_args]) == 0
    assert "/fct_payments/data/" in capsys.readouterr().out


def test_build_without_closed_cycles_fails_on_null_first_day_estimate(
    spark, warehouse, tmp_path, capsys
):
    raw_dir = write_tables(
        tmp_path, raw_payments=[payment(1, 7, -3)], raw_students=[make_student(7)]
    )

    assert main(["build", "--raw", raw_dir, "--warehouse", warehouse.path]) == 1

    assert capsys.readouterr().out.splitlines() == [
        "FAIL fct_breakage_daily.breakage_usd not_null: 1",
        "56 checks: 1 failed, 0 warned",
    ]
    assert warehouse.read("fct_breakage_daily").count() == 4


def test_query_and_stream_read_raw_parquet(spark, warehouse, tmp_path):
    write_rows(
        tmp_path / "raw_payments.parquet" / "1", "raw_payments", [payment(1, 7, -40, 4)]
    )
    write_rows(
        tmp_path / "raw_lessons.parquet" / "1", "raw_lessons", [lesson(1, 7, -11, "5")]
    )
    common_args = ["--raw", str(tmp_path), "--cycle-days", "30"]
    output_path = str(tmp_path / "result")

    assert main(["query", "cycle_usage", *common_args, "--output", output_path]) == 0
    assert (
        main(["stream", "overbooking", *common_args, "--warehouse", warehouse.path])
        == 0
    )

    assert collect_sorted_rows(
        spark.read.parquet(output_path), "hours_booked_so_far"
    ) == [(5,)]
    assert collect_sorted_rows(
        warehouse.read("overbooking_alerts"), "hours_at_alert"
    ) == [(5,)]


@pytest.mark.parametrize(
    ("stream", "table", "column", "value"),
    [
        ("lessons", "live_lessons", "hours_booked", 5),
        ("students", "live_students", "country_code", "de"),
        ("bookings", "live_daily_bookings", "country_code", "us"),
        ("cycle-usage", "live_cycle_usage", "hours_remaining", 3),
        ("realised-breakage", "live_realised_breakage", "realised_usd", 30),
    ],
)
def test_each_stream_writes_its_target_table(
    warehouse, tmp_path, stream, table, column, value
):
    row_by_table = {
        "raw_students": make_student(7),
        "raw_student_updates": update(1, 7, -5, country="DE"),
        "raw_payments": payment(1, 7, -40),
        "raw_lessons": lesson(1, 7, -30, "5"),
    }
    for source_table, row in row_by_table.items():
        write_rows(tmp_path / f"{source_table}.parquet" / "1", source_table, [row])

    assert (
        main(["stream", stream, "--raw", str(tmp_path), "--warehouse", warehouse.path])
        == 0
    )

    assert collect_sorted_rows(warehouse.read(table), column) == [(value,)]


@pytest.mark.parametrize(
    ("command", "line"),
    [
        ("run", "write-lesson-fact\n    Replace fct_lessons."),
        ("stream", "lessons\n    Keep live_lessons"),
        ("query", "report_by_persona\n    The breakage rate of each persona."),
    ],
)
def test_help_describes_each_choice(capsys, command, line):
    with pytest.raises(SystemExit):
        main([command, "--help"])

    assert line in capsys.readouterr().out
