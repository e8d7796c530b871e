"""Row-level business rules for payments, and reconciliation of totals between layers."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import IS_CLOSED
from unspent.functions.numbers import sum_or_zero, round_to_two_places
from unspent.quality.checks import RULE, Check
from unspent.settings import Settings


@dataclass(frozen=True)
class Rule:
    """A business rule, violated by payments matching ``where`` and ``<found> <relation> <limit>``.

    These four fields are SQL fragments. Severity ``warn`` does not fail a run.
    """

    name: str
    found: str
    relation: str
    limit: str
    where: str = "true"
    severity: str = "error"

    @property
    def broken_when(self) -> str:
        """The SQL predicate matching payments that violate the rule."""
        return f"{self.where} AND {self.found} {self.relation} {self.limit}"

    def as_check(self) -> Check:
        """Build a check that counts and lists the payments that violate the rule."""
        columns = re.findall(r"\b[a-z]+_\w+", self.broken_when)
        return Check.of_rows(
            "",
            self.name,
            self.broken_when,
            kind=RULE,
            severity=self.severity,
            tested=tuple(dict.fromkeys(columns)),
            found=self.found,
            limit=self.limit,
        )


def get_business_rules(settings: Settings) -> dict[str, list[Rule]]:
    """Return the business rules, keyed by model name."""
    cycle_span = "datediff(cycle_end, cycle_start)"
    last_day = str(settings.last_day)
    return {
        "payment_cycles": [
            Rule("cycle_length", cycle_span, "!=", last_day),
            Rule("cycle_ends_after_start", cycle_span, "<", "0"),
        ],
        "fct_payments": [
            Rule("fact_cycle_length", cycle_span, "!=", last_day),
            Rule(
                "closed_has_actual_breakage",
                "actual_breakage_hours",
                "IS",
                "NULL",
                IS_CLOSED,
            ),
            Rule(
                "hours_add_up_to_plan",
                "hours_booked_so_far + actual_breakage_hours",
                "!=",
                "hours_purchased",
                where=f"{IS_CLOSED} AND hours_booked_so_far <= hours_purchased",
            ),
            Rule("breakage_not_exceed_plan", "breakage_hours", ">", "hours_purchased"),
            # Commission and breakage are rounded separately, which can add a cent.
            Rule(
                "total_revenue_not_exceed_plan",
                "commission_usd + breakage_usd",
                "- 0.01 >",
                "total_plan_value_usd",
            ),
            # The booking system does not enforce the plan's limit, so this is expected to occur.
            Rule(
                "no_overbooking",
                "hours_booked_so_far",
                ">",
                "hours_purchased",
                severity="warn",
            ),
        ],
    }


def find_violations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return one row per payment and violated rule, in a single pass without a shuffle."""
    result_structs = (
        f"struct('{rule.name}' AS rule_name, payment_id, '{rule.severity}' AS severity,"
        f" {rule.broken_when} AS is_broken)"
        for rule in rules
    )
    return (
        df.filter(" OR ".join(f"({rule.broken_when})" for rule in rules))
        .selectExpr(f"inline(array({', '.join(result_structs)}))")
        .filter("is_broken")
        .drop("is_broken")
    )


def reconcile(staged_payments: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Compare the count and total value of payments between staging and the payment fact.

    Duplicate payments, and payments that arrived too late for a merge, show up as differences.
    """

    def compute_totals(payments: DataFrame, is_staged: bool) -> DataFrame:
        return payments.agg(
            F.lit(is_staged).alias("is_staged"),
            round_to_two_places("count(*)").alias("payment_count"),
            sum_or_zero("total_plan_value_usd").alias("plan_value"),
        )

    return (
        compute_totals(staged_payments, True)
        .union(compute_totals(payment_fact, False))
        .unpivot("is_staged", ["payment_count", "plan_value"], "check_name", "amount")
        .groupBy("check_name")
        .agg(
            sum_or_zero("amount", where="is_staged").alias("staged_total"),
            sum_or_zero("amount", where="NOT is_staged").alias("fact_total"),
        )
        .withColumn("difference", round_to_two_places("staged_total - fact_total"))
        .withColumn("status", F.expr("IF(difference = 0, 'pass', 'fail')"))
    )
