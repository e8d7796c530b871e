"""Example-based tests for payment cycle, breakage and revenue calculations."""

from datetime import date
from decimal import Decimal as D

import pytest

from tests.support import TODAY, day, lesson, payment, collect_sorted_rows, make_student
from unspent import Settings
from unspent.models import facts, rates
from unspent.plans.facts import DAILY_FACT, PAYMENT_FACT, update_facts
from unspent.plans.tables import create_view


def collect_by_payment_id(df) -> dict:
    return {row.payment_id: row for row in df.collect()}


def test_closed_cycle_revenue_is_commission_plus_breakage(models_of):
    models = models_of(
        [
            payment(1, 1, -40),
            payment(2, 2, -40),
            payment(3, 3, -40),
            payment(4, 4, -40, None),
        ],
        [lesson(1, 1, -30, "6"), lesson(2, 2, -30, "12"), lesson(3, 4, -30, "3")],
    )
    columns = (
        "payment_id",
        "breakage_usd",
        "commission_usd",
        "total_revenue_usd",
        "is_overbooked",
    )

    assert collect_sorted_rows(models.settled(models.cycles), *columns) == [
        (1, 20, 12, 32, False),
        (2, 0, 16, 16, True),
        (3, 80, 0, 80, False),
        (4, 0, 6, 6, False),
    ]


def test_revenue_is_rounded_after_summing_components(models_of):
    models = models_of([payment(1, 1, -40, 1, "10.05")], [lesson(1, 1, -30, "0.5")])
    settled_df = models.settled(models.cycles)

    assert collect_sorted_rows(
        settled_df, "breakage_usd", "commission_usd", "total_revenue_usd"
    ) == [(D("5.03"), D("1.01"), D("6.03"))]


def test_cycle_date_range_is_inclusive_and_ignores_time_of_day(models_of):
    start_offset = (date(2026, 1, 5) - TODAY).days
    hours_by_offset = {-0.00001: "1", 0: "2", 27.99999: "4", 28: "8"}
    models = models_of(
        [payment(1, 1, start_offset + 0.9)],
        [
            lesson(1, 1, start_offset + offset, hours)
            for offset, hours in hours_by_offset.items()
        ],
    )

    assert collect_sorted_rows(
        models.used(models.cycles), "cycle_end", "hours_booked_so_far"
    ) == [(date(2026, 2, 1), 6)]


def test_selects_estimation_method_by_cycle_state(models_of):
    payment_specs = {
        1: (-27, 8),
        2: (-60, 4),
        3: (-26, 8),
        4: (-3, 8),
        5: (0, 8),
        6: (0, 20),
        7: (0, 4),
    }
    booked_hours = {1: "6", 2: "1", 3: "6.5", 4: "0.5", 5: "7", 7: "4", 8: "1"}
    payment_specs[8] = (2, 8)
    models = models_of(
        [payment(n, n, offset, hours) for n, (offset, hours) in payment_specs.items()],
        [lesson(n, n, payment_specs[n][0], hours) for n, hours in booked_hours.items()],
    )

    payments_df = models.valued_payments()

    assert collect_sorted_rows(
        payments_df, "payment_id", "estimation_method", "breakage_hours"
    ) == [
        (1, "actual", 2),
        (2, "actual", 3),
        (3, "burn_rate_projection", 1),
        (4, "burn_rate_projection", D("3.3333")),
        (5, "historical_rate_fallback", 2),
        (6, "historical_rate_fallback", 10),
        (7, "fully_booked_zero", 0),
        (8, "burn_rate_projection", 22),
    ]


def test_first_day_estimate_is_null_without_history(models_of):
    payments_df = models_of([payment(1, 1, 0)]).valued_payments()

    amounts = collect_sorted_rows(
        payments_df, "breakage_usd", "commission_usd", "total_revenue_usd"
    )

    assert amounts == [(None, 0, None)]


def test_snapshots_project_rounded_burn_rate_and_ignore_future_lessons(models_of):
    models = models_of(
        [payment(1, 1, -3), payment(2, 1, 1)],
        [lesson(1, 1, -1, "0.5"), lesson(2, 1, 1)],
    )

    assert collect_sorted_rows(
        models.valued_days(), "snapshot_date", "daily_burn_rate", "breakage_hours"
    ) == [
        (day(-3), None, None),
        (day(-2), 0, 8),
        (day(-1), D("0.25"), 1),
        (day(0), D("0.1667"), D("3.3324")),
    ]


def test_average_breakage_rate_rounds_half_up(models_of):
    # Three rates of 1/3 and one of 0.025 average to exactly 0.25625.
    usage_by_id = {1: (3, "2"), 2: (6, "4"), 3: (12, "8"), 4: (4, "3.9")}
    models = models_of(
        [
            payment(n, n, -40, purchased_hours)
            for n, (purchased_hours, _) in usage_by_id.items()
        ],
        [
            lesson(n, n, -40, booked_hours)
            for n, (_, booked_hours) in usage_by_id.items()
        ],
    )
    rates_df = rates.compute_historical_rates(models.rate_totals(), models.settings)

    assert set(collect_sorted_rows(rates_df, "overall_avg_breakage_rate")) == {
        (D("0.2563"),)
    }


@pytest.mark.parametrize(
    "inline_up_to", [0, 2, 3], ids=["none", "one too few", "just enough"]
)
def test_inlined_and_joined_rates_match(models_of, inline_up_to):
    closed_plan_hours = {1: 4, 2: 8, 3: -4, 4: 0, 5: None}
    models = models_of(
        [payment(n, n, -40, hours) for n, hours in closed_plan_hours.items()]
        + [payment(6, 6, 0, 20)],
        [lesson(1, 1, -40), lesson(2, 2, -40, "5")],
    )

    cycle_rates_df = rates.with_rates(
        models.cycles, models.rate_totals(), models.settings, inline_up_to
    )

    assert collect_sorted_rows(
        cycle_rates_df, "payment_id", "historical_avg_breakage_rate"
    ) == list(enumerate([D("0.75"), D("0.375"), 0, None, None, None], start=1))
    assert set(collect_sorted_rows(cycle_rates_df, "overall_avg_breakage_rate")) == {
        (D("0.375"),)
    }


def test_rate_lookup_handles_thousands_of_plan_sizes(models_of):
    closed_payments = [payment(hours, hours, -40, hours) for hours in range(1, 2001)]
    models = models_of(
        [*closed_payments, payment(0, 0, 0, 2000)], [lesson(1, 2000, -40, "500")]
    )

    assert collect_sorted_rows(
        models.valued_payments().filter("is_estimate"), "breakage_hours"
    ) == [(1500,)]


def test_deduplication_keeps_first_payment_and_latest_student_record(spark, models_of):
    models = models_of(
        payments=[
            payment(1, 7, -50.5, None, loaded=-50),
            payment(1, 7, -50.5, 12, loaded=-50),
            payment(1, 7, -50.5, 4, loaded=-49),
            payment(2, 7, -50.75),
            payment(3, 7, -10),
            payment(4, 8, -10),
        ],
        students=[
            make_student(7, persona="old", loaded=-90),
            make_student(7, persona=" NEW ", loaded=-80),
        ],
    )
    create_view(models, "payment_cycles")
    columns = "payment_id, hours_purchased, cycle_number, student_type, persona"

    assert collect_sorted_rows(spark.sql(f"SELECT {columns} FROM payment_cycles")) == [
        (1, 12, 2, "new", "new"),
        (2, 8, 1, "new", "new"),
        (3, 8, 3, "returning", "new"),
        (4, 8, 1, "new", None),
    ]


def test_fact_tables_have_expected_columns_and_values(models_of, warehouse):
    models = models_of(
        [payment(1, 7, -38), payment(2, 7, -10)],
        [lesson(1, 7, -30, "6"), lesson(2, 7, -10), lesson(3, 7, -4)],
        [make_student(7, joined=-50)],
    )
    update_facts(models, warehouse)
    payments_df = warehouse.read(PAYMENT_FACT)
    snapshots_df = warehouse.read(DAILY_FACT)
    closed_cycle, open_cycle = (
        collect_by_payment_id(payments_df)[n].asDict() for n in (1, 2)
    )

    assert payments_df.columns == [*facts.PAYMENT_FACT_COLUMNS, "first_run", "last_run"]
    assert snapshots_df.columns == [*facts.DAILY_FACT_COLUMNS, "run_date"]
    assert open_cycle.pop("updated_at") is not None
    assert open_cycle == {
        "payment_id": 2,
        "student_id": 7,
        "cycle_start": day(-10),
        "cycle_end": day(17),
        "cycle_status": "open",
        "days_elapsed": 10,
        "days_remaining": 17,
        "hours_purchased": 8,
        "price_per_hour_usd": 10,
        "total_plan_value_usd": 80,
        "student_type": "returning",
        "cycle_number": 2,
        "country_code": "us",
        "persona": "relocator",
        "acquisition_channel": "paid",
        "first_subject": "english",
        "join_cohort": date(2026, 2, 1),
        "payment_cohort": date(2026, 4, 1),
        "join_date": day(-50),
        "lifecycle_stage": "early_lifecycle",
        "days_to_first_payment": 12,
        "first_payment_cohort": date(2026, 3, 1),
        "total_payments": 2,
        "hours_booked_so_far": 2,
        "hours_remaining": 6,
        "lessons_count": 2,
        "last_booking_date": day(-4),
        "daily_burn_rate": D("0.2"),
        "is_fully_booked": False,
        "historical_avg_breakage_rate": D("0.25"),
        "overall_avg_breakage_rate": D("0.25"),
        "estimation_method": "burn_rate_projection",
        "actual_breakage_hours": None,
        "estimated_breakage_hours": D("2.4"),
        "breakage_hours": D("2.4"),
        "actual_breakage_usd": None,
        "estimated_breakage_usd": 24,
        "breakage_usd": 24,
        "is_estimate": True,
        "commission_usd": 4,
        "total_revenue_usd": 28,
        "is_overbooked": False,
        "first_run": TODAY,
        "last_run": TODAY,
    }
    assert (
        closed_cycle["actual_breakage_usd"],
        closed_cycle["estimated_breakage_usd"],
    ) == (20, None)

    shared_columns = [name for name in snapshots_df.columns if name in open_cycle]
    latest_snapshots_df = snapshots_df.filter(
        f"snapshot_date = least(cycle_end, DATE '{TODAY}')"
    )
    assert snapshots_df.count() == 28 + 11
    assert collect_sorted_rows(
        latest_snapshots_df, *shared_columns
    ) == collect_sorted_rows(payments_df, *shared_columns)


@pytest.mark.parametrize("cycle_days", [1, 7, 120])
def test_cycle_length_and_commission_rate_are_configurable(models_of, cycle_days):
    models = models_of(
        [payment(1, 1, -200)],
        [lesson(1, 1, -201 + cycle_days, "2"), lesson(2, 1, -200 + cycle_days)],
        cycle_days=cycle_days,
        commission_rate=D("0.125"),
    )
    snapshots = collect_sorted_rows(
        models.valued_days(), "days_elapsed", "cycle_status", "total_revenue_usd"
    )

    assert len(snapshots) == cycle_days
    assert snapshots[-1] == (cycle_days - 1, "closed", D("62.5"))


@pytest.mark.parametrize(
    "wrong", [{"cycle_days": 0}, {"lookback_days": -1}, {"commission_rate": D("20")}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
