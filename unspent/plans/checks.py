"""Run data quality checks and store the results.

Results are written to ``check_results``, payments that violate a rule to ``rule_violations``, and
reconciliation totals to ``reconciliations``. A rerun for the same date overwrites that date's rows.
The daily fact is checked by week, and ``snapshot_checks`` caches the results of unchanged weeks.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from unspent.models.graph import Models
from unspent.plans.facts import DAILY_FACT, PAYMENT_FACT
from unspent.plans.sizing import tune_shuffle_for_snapshots
from unspent.plans.summary import SNAPSHOT_VERSION
from unspent.plans.tables import VIEWS
from unspent.quality import rules
from unspent.quality.checks import (
    RECONCILIATION,
    RULE,
    SCHEMA,
    Check,
    to_numeric_sql,
    count_failures,
    failing_rows,
)
from unspent.quality.schema_checks import SCHEMA_CHECKS, get_row_id_column
from unspent.sources.warehouse import Warehouse

_STATUS_SQL = (
    "IF(failures = 0, 'pass', IF(severity = 'warn', 'warn', 'fail')) AS status"
)


@dataclass(frozen=True)
class CheckReport:
    """The results of all executed checks. Warnings alone do not fail a run."""

    results: list[Row]

    @property
    def failures(self) -> list[Row]:
        """The failed checks with severity ``error``."""
        return [result for result in self.results if result.status == "fail"]

    @property
    def warnings(self) -> list[Row]:
        """The failed checks with severity ``warn``."""
        return [result for result in self.results if result.status == "warn"]

    def __str__(self) -> str:
        lines = [
            f"{row.status.upper()} {'.'.join(filter(None, [row.model, row.column_name]))}"
            f" {row.check_name}: {row.failures}"
            for row in (*self.failures, *self.warnings)
        ]
        totals = f"{len(self.failures)} failed, {len(self.warnings)} warned"
        return "\n".join([*lines, f"{len(self.results)} checks: {totals}"])


@dataclass(frozen=True)
class CheckRunner:
    """Runs data quality checks on model views and the tables built from them."""

    models: Models
    warehouse: Warehouse

    def run(
        self,
        names: Collection[str],
        kinds: Collection[str] = (SCHEMA, RULE, RECONCILIATION),
    ) -> CheckReport:
        """Run checks of the given kinds on the named models and store the results."""
        results = []
        for name in names:
            if selected_checks := [
                check for check in self._checks(name) if check.kind in kinds
            ]:
                results.append(
                    self._count(name, selected_checks).selectExpr(
                        f"'{name}' AS model", "*"
                    )
                )
        if RECONCILIATION in kinds and PAYMENT_FACT in names:
            results.append(self._reconcile())
        if not results:
            return CheckReport([])

        results_with_status = _union(results).selectExpr("*", _STATUS_SQL)
        replace_where = F.col("model").isin(*names) & F.col("kind").isin(*kinds)
        stored_results = self._replace_today(
            "check_results", results_with_status, replace_where
        ).collect()
        if rule_results := [result for result in stored_results if result.kind == RULE]:
            self._store_violations(rule_results)
        return CheckReport(sorted(stored_results, key=str))

    def store_failing_rows(self, report: CheckReport) -> None:
        """Overwrite the ``failing_rows`` table with the rows that failed the checks in ``report``.

        Expects a report covering all checks. Only checks that failed or warned are rerun.
        """
        failed_results = *report.failures, *report.warnings
        failed_keys = {
            (row.model, row.column_name or "", row.check_name) for row in failed_results
        }
        run_date = self.models.settings.as_of
        reconciliations = self.warehouse.table("reconciliations").read_between(
            run_date, run_date
        )
        failure_dfs = [
            reconciliations.filter("status = 'fail'").selectExpr(
                f"'{PAYMENT_FACT}' AS model",
                "CAST(NULL AS STRING) AS column_name",
                "check_name",
                "'error' AS severity",
                "CAST(NULL AS BIGINT) AS row_id",
                "CAST(NULL AS DATE) AS snapshot_date",
                f"{to_numeric_sql('fact_total')} AS found_value",
                f"{to_numeric_sql('staged_total')} AS limit_value",
                "to_json(struct(fact_total, staged_total)) AS tested",
            )
        ]
        for name in sorted({model for model, _, _ in failed_keys}):
            model_checks = self._checks(name)
            if checks := [
                c
                for c in model_checks
                if (name, c.column_name, c.check_name) in failed_keys
            ]:
                df = failing_rows(self._rows(name), checks, get_row_id_column(name))
                failure_dfs.append(df.withColumn("model", F.lit(name)))
        df = _union(failure_dfs).withColumn("run_date", F.lit(run_date))
        self.warehouse.table("failing_rows").overwrite(df)

    def _checks(self, name: str) -> list[Check]:
        model_rules = rules.get_business_rules(self.models.settings).get(name, [])
        return [*SCHEMA_CHECKS[name], *(rule.as_check() for rule in model_rules)]

    def _count(self, name: str, checks: list[Check]) -> DataFrame:
        """Count a model's check failures. For the daily fact, only changed weeks are read."""
        if name != DAILY_FACT:
            return count_failures(self._rows(name), checks)
        snapshots = self.warehouse.table(name)
        weekly_cache = self.warehouse.table("snapshot_checks")
        definitions = [check.failures for check in checks]
        is_cache_valid = weekly_cache.notes.get("checks") == definitions
        changes = snapshots.changes_since(
            weekly_cache.notes[SNAPSHOT_VERSION] if is_cache_valid else 0
        )
        changed_weeks = changes.rewritten | changes.extended
        if changed_weeks or not is_cache_valid:
            week = F.expr(f"CAST({snapshots.layout.partition} AS STRING)")
            changed_df = snapshots.read(
                changed_weeks.intersection(snapshots.partitions)
            )
            counts = count_failures(
                changed_df.withColumn("week", week), checks, by=["week"]
            )
            if is_cache_valid:
                counts = counts.unionByName(
                    weekly_cache.read().filter(~F.col("week").isin(*changed_weeks))
                )
            metadata = {SNAPSHOT_VERSION: snapshots.version, "checks": definitions}
            with tune_shuffle_for_snapshots(changed_df):
                weekly_cache.overwrite(counts, notes=metadata)
        zero_counts = count_failures(snapshots.read([]), checks)
        return (
            zero_counts.unionByName(weekly_cache.read().drop("week"))
            .groupBy(*zero_counts.drop("failures").columns)
            .agg(F.sum("failures").alias("failures"))
        )

    def _store_violations(self, results: list[Row]) -> None:
        """Store the payments that violate business rules, rereading only models with violations."""
        all_rules = rules.get_business_rules(self.models.settings)
        checked_models = sorted({result.model for result in results})
        failed_models = {result.model for result in results if result.failures}
        violations = _union(
            rules.find_violations(self._rows(name), all_rules[name])
            .filter(F.lit(name in failed_models))
            .withColumn("model", F.lit(name))
            for name in checked_models
        )
        self._replace_today(
            "rule_violations", violations, F.col("model").isin(checked_models)
        )

    def _reconcile(self) -> DataFrame:
        """Reconcile staging with the payment fact, store the totals and return the check results."""
        totals = rules.reconcile(self.models.stg_payments, self._rows(PAYMENT_FACT))
        return self._replace_today("reconciliations", totals, F.lit(True)).selectExpr(
            f"'{PAYMENT_FACT}' AS model",
            "CAST(NULL AS STRING) AS column_name",
            "check_name",
            f"'{RECONCILIATION}' AS kind",
            "'error' AS severity",
            "IF(status = 'pass', 0L, 1L) AS failures",
        )

    def _rows(self, name: str) -> DataFrame:
        return (
            getattr(self.models, name) if name in VIEWS else self.warehouse.read(name)
        )

    def _replace_today(
        self, name: str, df: DataFrame, replace_where: Column
    ) -> DataFrame:
        """Replace the run date's rows matching ``replace_where`` with ``df`` and read them back."""
        table = self.warehouse.table(name)
        run_date = self.models.settings.as_of
        df = df.withColumn("run_date", F.lit(run_date))
        if existing_partitions := table.partitions_between(run_date, run_date):
            df = df.unionByName(table.read(existing_partitions).filter(~replace_where))
        table.replace(existing_partitions, df)
        return table.read_between(run_date, run_date).filter(replace_where)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
