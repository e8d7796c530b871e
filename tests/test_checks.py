"""The checks find the faults they are meant to, which a correct build never shows them."""

import pytest
from pyspark.sql import functions as F

from tests.support import lesson, payment, collect_sorted_rows, make_student
from unspent import Models
from unspent.plans import build
from unspent.quality import rules, schema_checks
from unspent.quality.checks import count_failures, failing_rows
from unspent.settings import DEFAULTS

VALID_PAYMENT = {
    "cycle_start": "DATE '2026-01-05'",
    "cycle_end": "DATE '2026-02-01'",
    "cycle_status": "'closed'",
    "hours_purchased": "8",
    "hours_booked_so_far": "6",
    "actual_breakage_hours": "2",
    "breakage_hours": "2",
    "commission_usd": "12",
    "breakage_usd": "68.01",
    "total_plan_value_usd": "80",
}
VIOLATION_CASES = [
    ({}, []),
    ({"hours_purchased": "NULL", "total_plan_value_usd": "NULL"}, []),
    ({"cycle_end": "DATE '2026-02-02'"}, ["cycle_length", "fact_cycle_length"]),
    (
        {"cycle_end": "DATE '2026-01-04'"},
        ["cycle_ends_after_start", "cycle_length", "fact_cycle_length"],
    ),
    ({"actual_breakage_hours": "NULL"}, ["closed_has_actual_breakage"]),
    ({"actual_breakage_hours": "NULL", "cycle_status": "'open'"}, []),
    ({"actual_breakage_hours": "1.99"}, ["hours_add_up_to_plan"]),
    ({"breakage_hours": "8.0001"}, ["breakage_not_exceed_plan"]),
    ({"breakage_usd": "68.02"}, ["total_revenue_not_exceed_plan"]),
    ({"hours_booked_so_far": "8.5", "actual_breakage_hours": "0"}, ["no_overbooking"]),
]


@pytest.mark.parametrize(("fault", "broken"), VIOLATION_CASES)
def test_each_business_rule_finds_its_fault(spark, fault, broken):
    values = {name: F.expr(value) for name, value in (VALID_PAYMENT | fault).items()}
    row = spark.range(1).toDF("payment_id").withColumns(values)
    all_rules = [
        rule for own in rules.get_business_rules(DEFAULTS).values() for rule in own
    ]

    found = rules.find_violations(row, all_rules)
    counted = count_failures(row, [rule.as_check() for rule in all_rules]).filter(
        "failures > 0"
    )

    assert [name for (name,) in collect_sorted_rows(found, "rule_name")] == broken
    assert collect_sorted_rows(counted, "check_name", "failures") == [
        (name, 1) for name in broken
    ]
    listed = failing_rows(row, [rule.as_check() for rule in all_rules], "payment_id")
    assert [name for (name,) in collect_sorted_rows(listed, "check_name")] == broken


def test_schema_checks_count_values_or_rows_and_let_nulls_pass(spark):
    rows = spark.sql(
        """SELECT * FROM VALUES (1, 'open', 4), (1, 'open', 3), (1, 'gone', 3), (2, NULL, NULL),
           (NULL, 'gone', 20), (NULL, 'open', 21) AS t(id, status, hours)"""
    )
    checks = [
        schema_checks.unique("id"),
        *schema_checks.not_null("id"),
        schema_checks.accepted_values("status", ["open", "closed"]),
        schema_checks.satisfies("hours", "in_range", "BETWEEN 4 AND 20"),
    ]

    found = collect_sorted_rows(count_failures(rows, checks), "check_name", "failures")

    assert dict(found) == {
        "unique": 1,
        "not_null": 2,
        "accepted_values": 2,
        "in_range": 3,
    }
    listed = collect_sorted_rows(
        failing_rows(rows, checks, "id"), "check_name", "found_value", "tested"
    )
    assert len(listed) == 8
    assert {
        ("unique", 3, '{"id":1}'),
        ("accepted_values", None, '{"status":"gone"}'),
    } < {*listed}


def test_two_keys_cannot_share_a_pass(spark):
    with pytest.raises(ValueError, match="only one check"):
        count_failures(
            spark.range(1), [schema_checks.unique("id"), schema_checks.unique("id + 1")]
        )


def test_a_repeated_snapshot_is_found_on_any_date(spark):
    days = spark.range(2).selectExpr(
        "id", "explode(sequence(DATE '1969-09-01', DATE '1970-06-01')) AS day"
    )
    repeats = days.filter("id = 1 AND day(day) = 1")
    check = [schema_checks.unique_per_day("id", "day")]

    assert count_failures(days, check).first().failures == 0
    assert count_failures(days.union(repeats), check).first().failures == 10
    assert failing_rows(days.union(repeats).union(repeats), check, "id").count() == 20


def test_the_failing_rows_of_each_check_are_as_many_as_it_counted(
    spark, awkward_dir, warehouse
):
    models = Models.read(spark, awkward_dir)
    check = ["model", "column_name", "check_name"]
    build.write_marts(models, warehouse, rebuild=True)
    warehouse.table("failing_rows").overwrite(spark.range(1))

    build.list_failures(models, warehouse)

    counted = collect_sorted_rows(
        warehouse.read("check_results").filter("failures > 0"), *check, "failures"
    )
    assert (
        collect_sorted_rows(warehouse.read("failing_rows").groupBy(*check).count())
        == counted
    )


def test_failures_and_warnings_are_reported_apart_and_layers_check_alone(
    models_of, warehouse
):
    models = models_of(
        [payment(1, 7, -40), payment(1, 7, -40)],
        [lesson(1, 7, -40, "9")],
        [make_student(7)],
    )

    staging = build.build(models, warehouse, ["staging"])
    assert len(staging.results) == 18 and warehouse.table_names() == ["check_results"]

    marts = build.build(models, warehouse, ["marts"])

    assert str(marts).splitlines() == [
        "FAIL fct_payments payment_count: 1",
        "FAIL fct_payments plan_value: 1",
        "WARN fct_payments no_overbooking: 1",
        "28 checks: 2 failed, 1 warned",
    ]
    assert warehouse.read("check_results").count() == 18 + 28
    assert warehouse.read("fct_payments").count() == 1
    assert collect_sorted_rows(warehouse.read("reconciliations"), "difference") == [
        (1,),
        (80,),
    ]
    assert collect_sorted_rows(warehouse.read("rule_violations"), "rule_name") == [
        ("no_overbooking",)
    ]

    corrected = models_of(
        [payment(1, 7, -40)], [lesson(1, 7, -40, "8")], [make_student(7)]
    )

    assert (
        str(build.build(corrected, warehouse, ["marts"]))
        == "28 checks: 0 failed, 0 warned"
    )
    assert warehouse.read("check_results").count() == 18 + 28
    assert warehouse.read("rule_violations").isEmpty()
