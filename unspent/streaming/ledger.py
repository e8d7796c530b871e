"""Table-backed streaming state: lesson totals per student, date and micro-batch.

The ledger includes lessons with no matching plan yet, so their hours count towards late-arriving
plans. Totals are read as of a batch ID, so replaying a batch produces the same result.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.dates import within
from unspent.models.cycles import STUDENT_DAY_KEY
from unspent.models.usage import lesson_days, aggregate_by_cycle
from unspent.operators.lookup import prefilter_by_keys
from unspent.settings import Settings
from unspent.sources.table import MicroBatch, Table
from unspent.streaming.batches import get_date_range


class PostedBatch(NamedTuple):
    """A batch's daily lesson totals and the start date range of the cycles they could match."""

    days: DataFrame
    first: date
    last: date

    def nearby(self, cycles: DataFrame) -> DataFrame:
        """Return candidate cycles, prefiltered by start date and student without a shuffle."""
        cycles_in_range = cycles.filter(within("cycle_start", self.first, self.last))
        return prefilter_by_keys(cycles_in_range, self.days.select("student_id"))


@dataclass(frozen=True)
class Ledger:
    """Daily lesson totals stored in a table partitioned by ``booking_date``."""

    table: Table
    settings: Settings

    def post(self, lessons: DataFrame, batch: MicroBatch) -> PostedBatch:
        """Append a batch's daily lesson totals, unless the batch is already committed."""
        daily_totals = lesson_days(lessons, "load_date").withColumn(
            "batch_id", F.expr(f"{batch.number}L")
        )
        self.table.append(daily_totals, batch=batch)
        min_date, max_date = get_date_range(lessons, "booking_date")
        committed = self.table.read_between(min_date, max_date).filter(
            f"batch_id = {batch.number}"
        )
        return PostedBatch(
            committed, self.settings.first_start_covering(min_date), max_date
        )

    def booked_into(self, cycles: DataFrame, posted: PostedBatch) -> DataFrame:
        """Return the cycles that contain at least one lesson from the batch."""
        candidates = posted.nearby(cycles)
        matched = aggregate_by_cycle(
            candidates, posted.days, self.settings, F.count("*")
        )
        return candidates.join(matched, STUDENT_DAY_KEY, "left_semi")

    def days_of(
        self, students: DataFrame, min_start: date, max_start: date
    ) -> DataFrame:
        """Read the students' daily totals that could fall in cycles starting in the given range."""
        daily_totals = self.table.read_between(
            min_start, self.settings.end_of_cycle(max_start)
        )
        return prefilter_by_keys(daily_totals, students.select("student_id"))
