"""Models that read cycles from a stored table instead of recomputing the full payment history."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from unspent.functions.dates import on_or_after
from unspent.models.cycles import PAYMENT_CYCLE_COLUMNS, with_cycle_dates
from unspent.models.graph import Models
from unspent.operators.lookup import prefilter_by_keys

# The cycle output columns, plus the extra columns required by the fact tables.
STORED_CYCLE_COLUMNS = [
    *PAYMENT_CYCLE_COLUMNS,
    *"lifecycle_stage days_to_first_payment first_payment_cohort total_payments load_date".split(),
]


class StoredCycleModels(Models):
    """Models backed by ``stored_cycles``, with cycle status recomputed for the as-of date."""

    def __init__(self, models: Models, stored_cycles: DataFrame) -> None:
        super().__init__(models.raw, models.settings)
        self._stored = stored_cycles

    def of_students(self, df: DataFrame) -> Models:
        """Return the models prefiltered to the students in ``df``, allowing a few false positives."""
        filtered_cycles = prefilter_by_keys(self._stored, df.select("student_id"))
        return StoredCycleModels(super().of_students(df), filtered_cycles)

    @cached_property
    def payments(self) -> DataFrame:
        """The stored cycles, without the columns derived from the payment date."""
        derived_columns = (
            "cycle_end",
            "cycle_status",
            "days_elapsed",
            "days_remaining",
            "payment_cohort",
        )
        return self._stored.drop(*derived_columns).withColumnRenamed(
            "cycle_start", "payment_date"
        )

    @cached_property
    def stg_payments(self) -> DataFrame:
        """Same as :attr:`payments`, since the stored table is already deduplicated."""
        return self.payments

    @cached_property
    def profiled_cycles(self) -> DataFrame:
        """Cycles with their stored cycle numbers and student attributes."""
        return with_cycle_dates(self.payments, self.settings)

    def profiled_since(self, since: date) -> DataFrame:
        """Return the :attr:`profiled_cycles` that start on or after ``since``."""
        return self.profiled_cycles.filter(on_or_after("cycle_start", since))
