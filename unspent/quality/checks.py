"""Count and list data quality failures. All checks on a model share one pass over its rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Check types.
SCHEMA = "schema"
RULE = "rule"
RECONCILIATION = "reconciliation"


@dataclass(frozen=True)
class Check:
    """A data quality check on a model.

    Attributes:
        column_name: The column checked; empty for a check on whole rows.
        failures: A SQL aggregate that counts the failures within a group of rows.
        groups: The SQL expressions to group rows by; only one check per model may set them.
        severity: ``error``, or ``warn`` if failures do not fail a run.
        fails_when: The SQL predicate that matches failing rows; empty for a uniqueness check.
        tested: The columns whose values are reported with a failure.
        found: The SQL expression for the observed value, if there is one.
        limit: The SQL expression for the threshold or expected value it is compared with.
    """

    column_name: str
    check_name: str
    failures: str
    groups: tuple[str, ...] = ()
    kind: str = SCHEMA
    severity: str = "error"
    fails_when: str = ""
    tested: tuple[str, ...] = ()
    found: str = "NULL"
    limit: str = "NULL"

    @classmethod
    def of_rows(
        cls, column_name: str, check_name: str, fails_when: str, **kwargs
    ) -> "Check":
        """Create a row-level check from a failure predicate."""
        failures = f"count_if({fails_when})"
        return cls(column_name, check_name, failures, fails_when=fails_when, **kwargs)


def count_failures(
    df: DataFrame, checks: list[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check with its metadata and ``failures`` count, even for empty input.

    If ``by`` is given, return one row per check for each group of those columns.
    """
    if sum(bool(check.groups) for check in checks) > 1:
        raise ValueError("only one check of a model can group its rows")
    group_exprs = [F.expr(group) for check in checks for group in check.groups]
    group_counts = df.groupBy(*by, *group_exprs).agg(
        *[F.expr(f"{check.failures} AS failures_{i}") for i, check in enumerate(checks)]
    )
    result_exprs = (
        f"struct('{check.column_name}' AS column_name, '{check.check_name}' AS check_name,"
        f" '{check.kind}' AS kind, '{check.severity}' AS severity,"
        f" coalesce(sum(failures_{i}), 0) AS failures)"
        for i, check in enumerate(checks)
    )
    totals = group_counts.groupBy(*by).agg(
        F.expr(f"array({', '.join(result_exprs)}) AS results")
    )
    results = totals.selectExpr(*by, "inline(results)")
    return results.withColumn("column_name", F.expr("nullif(column_name, '')"))


def failing_rows(df: DataFrame, checks: list[Check], row_id: str) -> DataFrame:
    """Return one row per failure counted by :func:`count_failures`, with tested values as JSON."""
    date_sql = (
        "snapshot_date" if "snapshot_date" in df.columns else "CAST(NULL AS DATE)"
    )

    def build_failure_sql(check: Check) -> str:
        observed = check.found if check.fails_when else "count"
        tested_cols = ", ".join(check.tested)
        return f"""struct(
            nullif('{check.column_name}', '') AS column_name, '{check.check_name}' AS check_name,
            '{check.severity}' AS severity, {row_id} AS row_id, {date_sql} AS snapshot_date,
            {to_numeric_sql(observed)} AS found_value, {to_numeric_sql(check.limit)} AS limit_value,
            to_json(struct({tested_cols}), map('ignoreNullFields', 'false')) AS tested)"""

    def find_duplicates(check: Check) -> DataFrame:
        # A duplicated single-column key counts once; a key and date counts once per extra row.
        failure_count = "int(count - 1)" if len(check.tested) > 1 else "1"
        key_counts = df.dropna(subset=check.tested).groupBy(*check.tested).count()
        explode_sql = (
            f"inline(array_repeat({build_failure_sql(check)}, {failure_count}))"
        )
        return key_counts.filter("count > 1").selectExpr(explode_sql)

    failures = [find_duplicates(check) for check in checks if not check.fails_when]
    if row_checks := [check for check in checks if check.fails_when]:
        results_sql = ", ".join(
            f"IF({c.fails_when}, {build_failure_sql(c)}, NULL)" for c in row_checks
        )
        failing_rows = df.filter(
            " OR ".join(f"({check.fails_when})" for check in row_checks)
        )
        failures.append(
            failing_rows.selectExpr(f"inline(array_compact(array({results_sql})))")
        )
    return reduce(DataFrame.union, failures)


def to_numeric_sql(value: str) -> str:
    """Return SQL that casts a value to decimal, or to null if non-numeric (e.g. a date or text)."""
    return f"try_cast(CAST({value} AS STRING) AS DECIMAL(24, 4))"
