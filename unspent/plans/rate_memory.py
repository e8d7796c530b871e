"""Cache the totals used for historical rates between runs, in the ``rate_totals`` table.

Rates cover all closed cycles, but a daily run matches lessons only to recent ones. For older cycles
it uses the cached totals and adjusts them for the few students with late-arriving data.

More rows can be loaded on the run date after the run has finished. The cache therefore counts only
rows loaded *before* that date, so the next run can recompute their totals exactly and subtract them.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import booking_state
from unspent.functions.dates import on_or_after
from unspent.functions.numbers import sum_or_zero
from unspent.models.graph import Models
from unspent.models.rates import rate_totals
from unspent.sources.scratch import materialise
from unspent.sources.warehouse import Warehouse

_TABLE = "rate_totals"
_GRAIN = ["cycle_start", "cycle_end", "hours_purchased"]


class RateTotalsCache:
    """Cached rate totals for a run that recomputes the cycles from ``since`` onward.

    Attributes:
        since: The requested start date, or ``date.min`` if the cache is missing or invalid.
    """

    def __init__(self, models: Models, warehouse: Warehouse, since: date) -> None:
        self._models = models
        self._today = models.settings.as_of
        self._table = warehouse.table(_TABLE)
        self._last_run = self._table.noted_date("delivered_before")
        self._cycles = (
            f"{models.settings.cycle_days} days, from {type(models).__name__}"
        )
        cycle_config_matches = self._table.notes.get("cycles") == self._cycles
        self.since = (
            since
            if cycle_config_matches and self._last_run <= self._today
            else date.min
        )
        self._remembered = self._table.read() if self.since > date.min else None

    def recent_cycles(self, *, as_reported: bool = False) -> DataFrame:
        """Return the cycles from ``since`` onward, with student attributes and usage."""
        models = self._models
        cycles = models.profiled_since(self.since)
        return models.used(
            cycles, self.since, as_reported=as_reported, before_today=self._today
        )

    def late_cycles(self) -> DataFrame | None:
        """Return cycles before ``since``, with usage, for students with late data in that period."""
        if self.since == date.min:
            return None
        models = self._models
        is_old = f"NOT {on_or_after('cycle_start', self.since)}"
        payments = models.stg_payments.selectExpr(
            "student_id", "load_date", "payment_date AS cycle_start"
        )
        lessons = models.stg_lessons.selectExpr(
            "student_id",
            "load_date",
            f"date_sub(booking_date, {models.settings.last_day})",
        )
        late_rows = (
            payments.union(lessons)
            .filter(on_or_after("load_date", self._last_run))
            .filter(is_old)
        )
        min_start = late_rows.selectExpr(
            f"min(greatest(cycle_start, DATE '{date.min}'))"
        ).first()[0]
        if min_start is None:
            return None
        affected_models = models.of_students(late_rows)
        cutoffs = {"before_today": self._today, "before_last_run": self._last_run}
        usage = affected_models.used(
            affected_models.cycles.filter(is_old), min_start, **cutoffs
        )
        return materialise(
            usage.select("student_id", *_GRAIN, "load_date", "hundredths", *cutoffs)
        )

    def current(self, recent: DataFrame, late: DataFrame | None) -> DataFrame:
        """Return totals over all cycles and loads; a date and plan size may have multiple rows."""
        return self._with_older(
            _compute_rate_totals(recent, "hundredths"), late, "hundredths", date.max
        )

    def remember(self, recent: DataFrame, late: DataFrame | None) -> None:
        """Store the totals for the next run."""
        recent_totals = _compute_rate_totals(recent, "before_today", self._today)
        totals = (
            self._with_older(recent_totals, late, "before_today", self._today)
            .groupBy(*_GRAIN)
            .agg(
                F.sum("cycles").alias("cycles"),
                sum_or_zero("unused_hours").alias("unused_hours"),
            )
        )
        metadata = {"delivered_before": str(self._today), "cycles": self._cycles}
        self._table.overwrite(totals, notes=metadata)

    def _with_older(
        self,
        recent_totals: DataFrame,
        late: DataFrame | None,
        booked_col: str,
        loaded_before: date,
    ) -> DataFrame:
        subtotals = [recent_totals]
        if self._remembered is not None:
            subtotals.append(
                self._remembered.filter(f"NOT {on_or_after('cycle_start', self.since)}")
            )
        if late is not None:
            previous_totals = _compute_rate_totals(
                late, "before_last_run", self._last_run
            )
            subtotals.append(
                previous_totals.selectExpr(*_GRAIN, "-cycles", "-unused_hours")
            )
            subtotals.append(_compute_rate_totals(late, booked_col, loaded_before))
        return reduce(DataFrame.union, subtotals)


def invalidate_rate_cache(warehouse: Warehouse) -> None:
    """Force the next run to reprocess all lessons. Required after overwriting the raw tables."""
    if (table := warehouse.table(_TABLE)).exists:
        table.overwrite(table.read([]), notes={"cycles": None})


def _compute_rate_totals(
    cycles: DataFrame, booked_col: str, loaded_before: date = date.max
) -> DataFrame:
    """Compute rate totals for payments loaded before a date, using ``booked_col`` as booked time."""
    if loaded_before < date.max:
        cycles = cycles.filter(F.col("load_date") < loaded_before)
    cycles = cycles.withColumn("hundredths", F.zeroifnull(booked_col))
    return rate_totals(cycles.withColumns(booking_state()))
