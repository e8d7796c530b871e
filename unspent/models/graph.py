"""The model dependency graph, from raw tables to cycles with breakage and revenue."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.functions.breakage import booking_state
from unspent.functions.dates import on_or_after
from unspent.models import facts, rates, staging, usage
from unspent.models.cycles import (
    PAYMENT_CYCLE_COLUMNS,
    with_cycle_dates,
    with_payment_history,
)
from unspent.models.students import lifecycle_columns, build_student_dimension
from unspent.operators.lookup import prefilter_by_keys
from unspent.settings import DEFAULTS, Settings
from unspent.sources.raw import read_raw
from unspent.sources.scratch import materialise


class Models:
    """The models built on one set of raw tables. Each reads only the tables it depends on.

    Args:
        raw: A callable that returns a raw table by name, such as ``Warehouse.read`` or ``dict.get``.
        settings: The run configuration.
    """

    def __init__(
        self, raw: Callable[[str], DataFrame], settings: Settings = DEFAULTS
    ) -> None:
        self.raw = raw
        self.settings = settings

    @classmethod
    def read(
        cls, spark: SparkSession, raw_dir: str, settings: Settings = DEFAULTS
    ) -> "Models":
        """Create the models from a directory of raw Parquet tables."""
        return cls(partial(read_raw, spark, raw_dir), settings)

    def on(self, run_date: date) -> "Models":
        """Return the models as of ``run_date``, using only rows loaded on or before that date."""
        return Models(
            lambda table: self.raw(table).filter(F.col("load_date") <= run_date),
            replace(self.settings, as_of=run_date),
        )

    def of_students(self, df: DataFrame) -> "Models":
        """Return the models prefiltered to the students in ``df`` before any shuffle.

        The filter may admit a few false positives. Every included student keeps their full history.
        """
        return _StudentSubsetModels(self, df.select("student_id"))

    @cached_property
    def stg_students(self) -> DataFrame:
        """Valid student rows, including duplicates."""
        return staging.stage_students(self.raw("raw_students"))

    @cached_property
    def stg_payments(self) -> DataFrame:
        """Valid payment rows, including duplicates."""
        return staging.stage_payments(self.raw("raw_payments"))

    @cached_property
    def stg_lessons(self) -> DataFrame:
        """Valid lesson rows. Duplicates count as booked hours in every batch model."""
        return staging.stage_lessons(self.raw("raw_lessons"))

    @cached_property
    def stg_student_updates(self) -> DataFrame:
        """Valid profile updates."""
        return staging.stage_student_updates(self.raw("raw_student_updates"))

    @cached_property
    def students(self) -> DataFrame:
        """One row per student."""
        return staging.deduplicate_students(self.stg_students)

    @cached_property
    def payments(self) -> DataFrame:
        """One row per payment."""
        return staging.deduplicate_payments(self.stg_payments)

    @cached_property
    def lesson_days(self) -> DataFrame:
        """One row per student and booking date."""
        return usage.lesson_days(self.stg_lessons)

    @cached_property
    def cycles(self) -> DataFrame:
        """One row per payment, with its cycle's dates and progress."""
        return with_cycle_dates(self.payments, self.settings)

    @cached_property
    def dim_students(self) -> DataFrame:
        """One row per student, with cohorts and lifecycle stage."""
        return build_student_dimension(self.students, self.payments)

    @cached_property
    def profiled_cycles(self) -> DataFrame:
        """Cycles enriched with cycle numbers and the :attr:`dim_students` attributes."""
        return self._profiled(date.min)

    @cached_property
    def payment_cycles(self) -> DataFrame:
        """The output columns of :attr:`profiled_cycles`, which both fact tables are built on."""
        return self.profiled_cycles.selectExpr(*PAYMENT_CYCLE_COLUMNS)

    def profiled_since(self, since: date) -> DataFrame:
        """Return :attr:`profiled_cycles` from ``since`` on, computing history only for their students."""
        if since == date.min:
            return self.profiled_cycles
        active_student_models = self.of_students(
            self.stg_payments.filter(on_or_after("payment_date", since))
        )
        return active_student_models._profiled(since)

    def used(
        self,
        cycles: DataFrame,
        since: date = date.min,
        *,
        as_reported: bool = False,
        **delivered_before: date,
    ) -> DataFrame:
        """Add usage columns to a subset of these models' cycles.

        With ``since``, only cycles that start on or after it are kept, and earlier lessons are
        filtered out on read. With ``as_reported``, daily usage never counts a lesson before its
        load date. Each extra keyword argument adds a column of the same name, containing the usage
        loaded before the given cutoff date, in hundredths of an hour.
        """
        cutoff_flags = [
            (F.col("load_date") < cutoff).alias(name)
            for name, cutoff in delivered_before.items()
        ]
        cutoff_sums = [
            F.expr(f"sum(IF({name}, hundredths, 0)) AS {name}")
            for name in delivered_before
        ]
        known_on = (
            [F.expr("greatest(booking_date, load_date) AS known_on")]
            if as_reported
            else []
        )
        daily_usage = usage.lesson_days(self.stg_lessons, *cutoff_flags, *known_on)
        # Duplicate payments can only add unused dates, so the join need not wait for deduplication.
        cycle_ranges = with_cycle_dates(self.stg_payments, self.settings)
        if since > date.min:
            is_recent = on_or_after("cycle_start", since)
            cycles = cycles.filter(is_recent)
            cycle_ranges = cycle_ranges.filter(is_recent)
            daily_usage = daily_usage.filter(on_or_after("booking_date", since))
        date_column = "known_on" if as_reported else "booking_date"
        cycle_usage = usage.cycle_usage(
            cycle_ranges,
            daily_usage,
            self.settings,
            *cutoff_sums,
            counts_from=date_column,
        )
        return usage.with_usage(cycles, cycle_usage, self.settings)

    def settled(self, cycles: DataFrame, since: date = date.min) -> DataFrame:
        """Return the closed cycles from :meth:`used`, with actual breakage and revenue."""
        return facts.compute_closed_cycle_actuals(
            self.used(cycles, since), self.settings
        )

    def rate_totals(self) -> DataFrame:
        """Return the totals used to compute rates, materialised because they are read twice."""
        return materialise(rates.rate_totals(self.used(self.cycles)))

    def valued_payments(self) -> DataFrame:
        """Compute the payment fact measures without joining students or writing the table."""
        return facts.with_payment_revenue(self._rated_cycles(), self.settings)

    def valued_days(self, since: date = date.min) -> DataFrame:
        """Compute the daily fact measures without joining students or writing the table."""
        is_in_range = on_or_after("cycle_end", since)
        cycles = self._rated_cycles(
            f"IF({is_in_range}, hundredths_by_day, NULL) AS hundredths_by_day"
        )
        return facts.with_daily_revenue(
            facts.cycle_days(cycles, self.settings, since), self.settings
        )

    def _profiled(self, since: date) -> DataFrame:
        students = self.students.drop("join_ts")
        return with_payment_history(self.cycles, students, since).withColumns(
            lifecycle_columns()
        )

    def _rated_cycles(self, *extra_exprs: str) -> DataFrame:
        """Return formula inputs with rates. The inputs are materialised because the rates reuse them."""
        cycles_with_usage = materialise(
            self.used(self.cycles).selectExpr(*facts.FORMULA_INPUTS, *extra_exprs)
        )
        cycles_with_usage = cycles_with_usage.withColumns(booking_state())
        return rates.with_rates(
            cycles_with_usage, rates.rate_totals(cycles_with_usage), self.settings
        )


class _StudentSubsetModels(Models):
    def __init__(self, parent: Models, ids: DataFrame) -> None:
        super().__init__(
            lambda table: prefilter_by_keys(parent.raw(table), ids), parent.settings
        )
        self._everyone, self._ids = parent, ids

    @cached_property
    def payments(self) -> DataFrame:
        # Deduplicate across all versions of a payment: the retained one may have another student_id.
        versions = prefilter_by_keys(
            self._everyone.stg_payments, self.stg_payments.select("payment_id")
        )
        return prefilter_by_keys(staging.deduplicate_payments(versions), self._ids)
