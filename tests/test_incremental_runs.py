"""Tests for incremental runs and maintenance jobs: updates, idempotency and crash recovery."""

from dataclasses import replace
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from tests.support import (
    day,
    lesson,
    payment,
    collect_sorted_rows,
    make_student,
    update,
)
from unspent import Models, Warehouse
from unspent.cli import JOBS
from unspent.plans import build, maintenance, publish, summary, tables
from unspent.plans.facts import (
    DAILY_FACT,
    PAYMENT_FACT,
    PAYMENT_UPDATE_COLUMNS,
    update_facts,
)
from unspent.plans.journal import post_revenue
from unspent.plans.rate_memory import RateTotalsCache
from unspent.reports import dashboard
from unspent.sources.table import Table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(monkeypatch, table_name: str) -> None:
    """Make every write to the given table fail after writing its files but before committing."""
    original_replace = Table.replace

    def raise_crash(_):
        raise SimulatedCrash

    def replace_with_crash(table, partitions, rows, **options):
        overrides = {"audit": raise_crash} if table.path.endswith(table_name) else {}
        original_replace(table, partitions, rows, **options | overrides)

    monkeypatch.setattr(Table, "replace", replace_with_crash)


def read_business_rows(warehouse, table_name: str) -> list[tuple]:
    return collect_sorted_rows(warehouse.read(table_name).drop("updated_at"))


@pytest.fixture
def market(models_of) -> Models:
    return models_of(
        payments=[
            payment(1, 7, -200),
            payment(2, 7, -100),
            payment(3, 7, -5),
            payment(4, 8, 0),
        ],
        lessons=[
            lesson(1, 7, -199, "8"),
            lesson(2, 7, -90, "4", loaded=0),
            lesson(3, 7, -4, "2"),
            lesson(4, 7, -3, "7", loaded=0),
        ],
        students=[
            make_student(7, persona="old"),
            make_student(7, persona="new", loaded=0),
        ],
        updates=[update(1, 7, -20, persona="edited", loaded=0)],
    )


def test_merge_updates_measures_and_preserves_insert_only_columns(market, warehouse):
    update_facts(market.on(day(-1)), warehouse, [PAYMENT_FACT])
    update_facts(market.on(day(0)), warehouse, [PAYMENT_FACT])
    columns = [
        "hours_booked_so_far",
        "is_overbooked",
        "persona",
        "overall_avg_breakage_rate",
    ]

    # The late-arriving lesson is too old to update payment 2, but lowers the rate for payment 4.
    assert collect_sorted_rows(
        warehouse.read(PAYMENT_FACT), "payment_id", "last_run", *columns
    ) == [
        (1, day(-1), 8, False, "old", D("0.5")),
        (2, day(-1), 0, False, "old", D("0.5")),
        (3, day(0), 9, False, "old", D("0.5")),
        (4, day(0), 0, False, None, D("0.25")),
    ]

    long_lookback_models = Models(
        market.raw, replace(market.settings, lookback_days=120)
    )
    update_columns = [*PAYMENT_UPDATE_COLUMNS, "is_overbooked"]
    update_facts(
        long_lookback_models, warehouse, [PAYMENT_FACT], payment_updates=update_columns
    )

    corrected_rows = collect_sorted_rows(
        warehouse.read(PAYMENT_FACT), "payment_id", *columns[:2]
    )
    assert corrected_rows[1:3] == [(2, 4, False), (3, 9, True)]


def test_daily_run_recovers_from_crash_and_is_idempotent(
    market, warehouse, monkeypatch
):
    build.write_marts(market.on(day(-1)), warehouse, rebuild=False)
    previous_rows = read_business_rows(warehouse, DAILY_FACT)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, DAILY_FACT)
        build.refresh(market, warehouse)

    assert warehouse.read(PAYMENT_FACT).count() == 4
    assert read_business_rows(warehouse, DAILY_FACT) == previous_rows

    report = build.refresh(market, warehouse)
    rows_by_table = {
        name: read_business_rows(warehouse, name) for name in warehouse.table_names()
    }
    build.refresh(market, warehouse)

    assert len(report.results) == 56
    assert set(previous_rows) < set(rows_by_table[DAILY_FACT])
    assert [row[1:3] for row in rows_by_table["run_log"]] == [
        ("dim_students", 1),
        (DAILY_FACT, 28 + 28 + 6 + 1),
        (PAYMENT_FACT, 4),
    ]
    assert {
        name: read_business_rows(warehouse, name) for name in rows_by_table
    } == rows_by_table


@pytest.mark.parametrize(("last_run", "status"), [(-2, "closed"), (-3, "open")])
def test_merge_warns_when_missed_runs_leave_cycle_open(
    models_of, warehouse, caplog, last_run, status
):
    models = models_of([payment(1, 7, last_run - 26)])

    for run_offset in (last_run, 0):
        update_facts(models.on(day(run_offset)), warehouse, [PAYMENT_FACT])

    assert collect_sorted_rows(warehouse.read(PAYMENT_FACT), "cycle_status") == [
        (status,)
    ]
    assert ("stay open" in caplog.text) == (status == "open")


def test_late_arriving_lesson_reprocesses_only_affected_student(models_of, warehouse):
    models = models_of(
        payments=[*(payment(n, n, -301) for n in range(1, 5)), payment(5, 5, 0)],
        lessons=[lesson(1, 1, -300, "8", loaded=0), lesson(2, 2, -300, "4")],
    )
    update_facts(models.on(day(-1)), warehouse, [PAYMENT_FACT])

    rate_cache = RateTotalsCache(models, warehouse, day(-28))

    assert collect_sorted_rows(rate_cache.late_cycles(), "student_id") == [(1,)]
    assert collect_sorted_rows(rate_cache.recent_cycles(), "student_id") == [(5,)]
    update_facts(models, warehouse, [PAYMENT_FACT])
    latest_payment_df = warehouse.read(PAYMENT_FACT).filter("payment_id = 5")
    assert collect_sorted_rows(latest_payment_df, "overall_avg_breakage_rate") == [
        (D("0.625"),)
    ]


def test_rows_arriving_after_same_day_run_count_once_in_rates(models_of, warehouse):
    payments = [payment(1, 7, -100), payment(2, 8, 0)]
    early_lesson = lesson(1, 7, -99, "2", loaded=-1)
    late_lesson = lesson(2, 7, -98, "4", loaded=-1)
    update_facts(
        models_of(payments, [early_lesson]).on(day(-1)), warehouse, [PAYMENT_FACT]
    )

    full_models = models_of(
        [*payments, payment(3, 9, -100, loaded=-1)], [early_lesson, late_lesson]
    )
    update_facts(full_models, warehouse, [PAYMENT_FACT])

    latest_payment_df = warehouse.read(PAYMENT_FACT).filter("payment_id = 2")
    assert collect_sorted_rows(latest_payment_df, "overall_avg_breakage_rate") == [
        (D("0.625"),)
    ]


def test_daily_runs_maintain_summary_check_results_and_file_sort_order(
    market, warehouse
):
    def assert_summary_matches_fact() -> None:
        expected_df = dashboard.build_daily_summary(warehouse.read(DAILY_FACT))
        assert collect_sorted_rows(
            warehouse.read(summary.SUMMARY_TABLE)
        ) == collect_sorted_rows(expected_df)

    for run_offset in (-190, -1, 0):
        report = build.refresh(
            market.on(day(run_offset)), warehouse, stored_cycles=True
        )
        assert_summary_matches_fact()

    # The first run had no closed cycle to estimate from, and later runs still report that failure.
    assert "FAIL fct_breakage_daily.breakage_usd not_null: 1" in str(report)
    for table_name in (PAYMENT_FACT, DAILY_FACT):
        for file in warehouse.read(table_name).inputFiles():
            rows = pq.ParquetFile(file.removeprefix("file:")).read().to_pylist()
            sort_keys = [(row["cycle_start"], row["cycle_status"]) for row in rows]
            assert sort_keys == sorted(sort_keys)

    maintenance.expire_snapshots(market, warehouse)
    summary.refresh_summary(market, warehouse)

    assert_summary_matches_fact()
    outstanding_df = dashboard.outstanding_daily(
        warehouse.read(DAILY_FACT), market.settings
    )
    assert collect_sorted_rows(
        warehouse.read("outstanding_daily")
    ) == collect_sorted_rows(outstanding_df)
    assert DAILY_FACT not in str(build.check(market, warehouse, ["marts"]))


def test_journal_is_append_only_and_closes_posted_dates(models_of, warehouse):
    payments = [payment(1, 7, -40), payment(2, 8, -28), payment(3, 9, -60, loaded=-1)]
    lessons = [
        lesson(1, 7, -39, "2"),
        lesson(2, 7, -38, loaded=-3),
        lesson(3, 7, -37, loaded=0),
    ]
    columns = (
        "payment_id",
        "posting_date",
        "entry_type",
        "commission_usd",
        "breakage_usd",
    )
    post_revenue(models_of(payments, lessons).on(day(-3)), warehouse)
    initial_files = set(warehouse.read("revenue_journal").inputFiles())

    for _ in range(2):
        post_revenue(
            models_of(payments, [*lessons, lesson(4, 7, -36, "3", loaded=-3)]),
            warehouse,
        )

    assert initial_files < set(warehouse.read("revenue_journal").inputFiles())
    assert collect_sorted_rows(warehouse.read("revenue_journal"), *columns) == [
        (1, day(-13), "recognition", 4, 60),
        (1, day(-3), "adjustment", 2, -10),
        (1, day(-2), "adjustment", 6, -30),
        (1, day(0), "adjustment", 2, -10),
        (2, day(-1), "recognition", 0, 80),
        (3, day(-1), "recognition", 0, 80),
    ]


def test_incremental_posting_matches_single_run_journal(spark, awkward_dir, warehouse):
    models = Models.read(spark, awkward_dir)
    single_run_warehouse = Warehouse.scratch(spark)
    post_revenue(models, single_run_warehouse)

    for run_offset in (-40, -9, 0):
        post_revenue(models.on(day(run_offset)), warehouse)

    assert collect_sorted_rows(
        warehouse.read("revenue_journal")
    ) == collect_sorted_rows(single_run_warehouse.read("revenue_journal"))


def test_restate_snapshots_covers_full_retention_period(models_of, warehouse):
    models = models_of([payment(1, 7, -227)], [lesson(1, 7, -200, "9", loaded=0)])
    update_facts(models.on(day(-1)), warehouse, [DAILY_FACT])

    JOBS["restate-snapshots"](models, warehouse)

    restated_df = warehouse.read(DAILY_FACT).filter("hours_booked_so_far > 0")
    assert collect_sorted_rows(restated_df, "snapshot_date", "is_overbooked") == [
        (day(-200), True)
    ]


def test_unknown_fact_name_raises(market, warehouse):
    with pytest.raises(ValueError, match="fct_daily"):
        update_facts(market, warehouse, [PAYMENT_FACT, "fct_daily"])


def test_empty_snapshot_table_is_treated_as_initial_load(models_of, warehouse):
    models = models_of([payment(1, 7, -50, loaded=0)])

    update_facts(models.on(day(-1)), warehouse, [DAILY_FACT])
    update_facts(models.on(day(0)), warehouse, [DAILY_FACT])

    assert warehouse.read(DAILY_FACT).count() == 28


def test_rebuild_with_new_settings_overwrites_all_rows(market, warehouse):
    update_facts(market, warehouse)
    weekly_models = Models(
        market.on(day(-10)).raw, replace(market.settings, cycle_days=7)
    )

    update_facts(weekly_models, warehouse, rebuild=True)

    assert collect_sorted_rows(warehouse.read(PAYMENT_FACT), "cycle_end") == [
        (day(-194),),
        (day(-94),),
    ]
    assert warehouse.read(DAILY_FACT).count() == 14


def test_clustering_sorts_each_file_and_rejects_incomplete_write(
    spark, awkward_dir, warehouse, monkeypatch
):
    maintenance.rebuild_clustered(Models.read(spark, awkward_dir), warehouse)
    table = warehouse.table(PAYMENT_FACT)
    files = table.read().inputFiles()

    for file in files:
        starts = (
            pq.ParquetFile(file.removeprefix("file:")).read()["cycle_start"].to_pylist()
        )
        assert starts == sorted(starts) and starts[0].month == starts[-1].month

    original_write = Table._write_files

    def write_with_missing_row(table, df, *args):
        return original_write(table, df.offset(1), *args)

    monkeypatch.setattr(Table, "_write_files", write_with_missing_row)
    with pytest.raises(RuntimeError, match="lost or doubled"):
        maintenance.write_clustered(table, table.read())
    assert set(warehouse.read(PAYMENT_FACT).inputFiles()) == set(files)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (tables.merge_payment_cycles, "payment_cycles"),
        (tables.merge_changed_students, "dim_students_current"),
    ],
)
def test_merge_is_idempotent(market, warehouse, job, name):
    job(market.on(day(-1)), warehouse)
    first_run_rows = read_business_rows(warehouse, name)
    job(market.on(day(0)), warehouse)
    second_run_rows = read_business_rows(warehouse, name)

    job(market.on(day(0)), warehouse)

    assert first_run_rows != second_run_rows == read_business_rows(warehouse, name)


def test_dashboard_publish_is_atomic(market, warehouse, monkeypatch):
    def read_published_tables() -> dict:
        return {
            name: collect_sorted_rows(df)
            for name, df in publish.read_dashboard(warehouse).items()
        }

    update_facts(market, warehouse)
    publish.publish_dashboard(market, warehouse)
    published_tables = read_published_tables()

    crash_before_commit(monkeypatch, "dashboard")
    with pytest.raises(SimulatedCrash):
        publish.publish_dashboard(market.on(day(1)), warehouse)

    assert len(published_tables) == 8
    assert published_tables["by_plan"] == [(8, 2, 6, 2)]
    assert read_published_tables() == published_tables
