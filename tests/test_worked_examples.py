"""Query tests on small datasets with hand-calculated expected results.

Unless a test says otherwise, a plan has 8 hours at $10 per hour.
"""

import json
from datetime import date
from decimal import Decimal as D

import pytest

from tests.support import (
    day,
    lesson,
    timestamp_at,
    payment,
    collect_sorted_rows,
    make_student,
    update,
    write_tables,
)
from unspent import Warehouse, queries
from unspent.learning import burn_patterns
from unspent.plans.load import quarantine_rejects


@pytest.fixture
def ask(spark, tmp_path_factory):
    def run_query(name: str, *columns: str, **tables: list[tuple]) -> list[tuple]:
        folder = write_tables(tmp_path_factory.mktemp("example"), **tables)
        return collect_sorted_rows(
            queries.discover_queries()[name](spark, folder), *columns
        )

    return run_query


def test_estimate_intervals(ask):
    # On day 14 both closed plans projected 4 unused hours; they ended with 6 and 4.
    result = ask(
        "estimate_intervals",
        raw_payments=[payment(1, 1, -100), payment(2, 2, -100), payment(3, 3, -14)],
        raw_lessons=[
            lesson(1, 1, -99, "2"),
            lesson(2, 2, -99, "2"),
            lesson(3, 2, -80, "2"),
            lesson(4, 3, -10, "3"),
        ],
    )

    assert result == [(3, 14, 2, D("1.4142"), 0, D("4.7719"))]


def test_outstanding_bridge(ask):
    # Plan 1 closes today with half unused; yesterday it projected 8 - 28 x 0.1538 = 3.6936 hours.
    # Plan 2 opens today at that 50% breakage rate. Plan 3's estimate rises from 4 to 8 hours.
    result = ask(
        "outstanding_bridge",
        raw_payments=[payment(1, 1, -27), payment(2, 2, 0), payment(3, 3, -1)],
        raw_lessons=[lesson(1, 1, -20, "4")],
    )

    assert len(result) == 91
    assert result[-1] == (day(0), D("76.94"), 40, 40, D("36.94"), 120)


def test_student_history(ask):
    # The first update is a no-op after normalisation. The higher update ID breaks a timestamp tie.
    result = ask(
        "dim_students_history",
        *("version", "country_code", "valid_from", "valid_to", "is_current"),
        raw_students=[make_student(7)],
        raw_student_updates=[
            update(1, 7, -30, " us "),
            update(3, 7, -20, "FR"),
            update(2, 7, -20, "DE"),
            update(4, 7, -10, None),
            update(5, 8, -10, "ES"),
        ],
    )

    assert result == [
        (1, "us", None, timestamp_at(-20), False),
        (2, "fr", timestamp_at(-20), timestamp_at(-10), False),
        (3, None, timestamp_at(-10), None, True),
    ]


def test_cohort_revenue(ask):
    # Both students first pay on 7 January. Their plans end in February, and one more in March.
    result = ask(
        "cohort_revenue",
        raw_payments=[payment(1, 1, -100), payment(2, 2, -100), payment(3, 1, -72)],
        raw_lessons=[lesson(1, 1, -99, "5"), lesson(2, 1, -70, "9")],
    )

    assert result == [
        (date(2026, 1, 1), 1, 2, 110, 120, 60),
        (date(2026, 1, 1), 2, 2, 0, 16, 68),
    ]


def test_breakage_by_historical_segment(ask):
    # An update with the same timestamp as the second payment applies to it. Student 8 is unknown.
    result = ask(
        "breakage_by_historical_segment",
        raw_students=[make_student(7)],
        raw_student_updates=[update(1, 7, -60, "FR"), update(2, 8, -200, "ES")],
        raw_payments=[
            payment(1, 7, -100),
            payment(2, 7, -60, 4),
            payment(3, 8, -60, 6),
        ],
    )

    assert result == [
        (None, None, 1, 60, 0),
        ("fr", "relocator", 1, 40, 0),
        ("us", "relocator", 1, 80, 1),
    ]


def test_point_in_time_rates(ask):
    result = ask(
        "point_in_time_rates",
        raw_payments=[payment(1, 1, -100), payment(2, 2, -90, 4), payment(3, 3, -80)],
        raw_lessons=[lesson(1, 1, -99, "6"), lesson(2, 3, -79, "2")],
    )

    assert result == [
        (day(-73), 8, 1, D("0.25"), D("0.25")),
        (day(-63), 4, 1, 1, D("0.625")),
        (day(-53), 8, 2, D("0.5"), D("0.6667")),
    ]


def test_lookback_coverage(ask):
    # Two plans are final at close; one has a late-arriving lesson and one a late-arriving payment.
    result = ask(
        "lookback_coverage",
        raw_payments=[
            *(payment(n, n, -100) for n in (1, 2, 3)),
            payment(4, 4, -100, loaded=-40),
        ],
        raw_lessons=[lesson(1, 3, -90, loaded=-65)],
    )

    assert result == [(27, 2, 160, 0.5), (35, 1, 80, 0.75), (60, 1, 80, 1.0)]


def test_breakage_drivers(ask):
    # Breakage rates are 0 and 0.5 for the 4-hour plans and 1 for both 8-hour plans, so plan size
    # explains 0.5625 of the 0.6875 total sum of squares.
    result = ask(
        "breakage_drivers",
        raw_payments=[
            payment(n, n, -100, hours) for n, hours in enumerate((4, 4, 8, 8))
        ],
        raw_lessons=[lesson(1, 0, -99, "4"), lesson(2, 1, -99, "2")],
    )

    assert len(result) == 7
    assert [row for row in result if row[2:] != (1, 0)] == [
        ("hours_purchased", 4, 2, pytest.approx(0.5625 / 0.6875))
    ]


def test_large_plan_is_projected_without_overflow(ask):
    result = ask(
        "fct_payments",
        "breakage_hours",
        raw_payments=[payment(1, 7, -26, hours=10**13, price="1")],
        raw_lessons=[lesson(1, 7, -1)],
    )

    assert result == [(10**13 - D("1.0769"),)]


@pytest.mark.parametrize("order", [1, -1])
def test_line_with_byte_order_mark_is_rejected_at_any_position(ask, order):
    # These CSV lines are synthetic.
    lines = ["\ufeff1,7,2026-01-06 10:00:00,1", "2,7,2026-01-06 10:00:00,1"][::order]
    csv_rows = [
        (line_number, "lessons", "lessons.csv", line)
        for line_number, line in enumerate(lines)
    ]

    assert ask("load_lessons_csv", "lesson_id", csv_lines=csv_rows) == [(2,)]


def test_quarantine_stores_full_record_and_rejection_reason(models_of, warehouse):
    models = models_of(
        [payment(1, 7, -3, price="0"), payment(2, 7, -3)], [lesson(1, None, -2)]
    )

    quarantine_rejects(models, warehouse)

    rejected_rows = collect_sorted_rows(warehouse.read("rejected_rows"))
    assert [row[:3] for row in rejected_rows] == [
        ("raw_lessons", day(-2), "missing_student"),
        ("raw_payments", day(-3), "non_positive_amount"),
    ]
    assert json.loads(rejected_rows[0][3]) == {
        "lesson_id": 1,
        "booking_ts": "2026-04-15 00:00:00.000000",
        "hours_booked": 1,
        "load_date": "2026-04-15",
    }


def test_booking_patterns_are_stored_with_cluster_size_and_means(
    ask, warehouse, monkeypatch
):
    monkeypatch.setattr(Warehouse, "scratch", lambda spark: warehouse)
    lessons = [
        lesson(1, 1, -99),
        lesson(2, 2, -99, "3"),
        lesson(3, 2, -92),
        lesson(4, 3, -74),
    ]

    ask(
        "learned_burn_patterns",
        raw_payments=[payment(n, n, -100) for n in (1, 2, 3)],
        raw_lessons=lessons,
    )

    patterns = collect_sorted_rows(warehouse.read("burn_patterns"))
    assert patterns == [(0, 2, 0.875, 0.125, 0, 0), (3, 1, 0, 0, 0, 1)]


def test_fit_centroids_raises_if_not_converged(spark):
    shares = spark.sql("SELECT 0.6D, 0.4D, 0D, 0D").toDF(*burn_patterns.SHARE_COLUMNS)

    with pytest.raises(RuntimeError, match="not settled"):
        burn_patterns.fit_centroids(shares, most_iterations=1)
