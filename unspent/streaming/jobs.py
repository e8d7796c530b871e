"""Factory for streaming jobs that process new files in a directory of raw Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from unspent.models.graph import Models
from unspent.settings import DEFAULTS, Settings
from unspent.sources.raw import stream_raw
from unspent.sources.scratch import materialise
from unspent.sources.warehouse import Warehouse
from unspent.streaming import ingest, monitors, usage
from unspent.streaming.batches import StreamingJob


@dataclass(frozen=True)
class Streams:
    """Builds the streaming jobs. Static inputs are read once, when a job is built."""

    raw_folder: str
    warehouse: Warehouse
    settings: Settings = DEFAULTS
    batch_bytes: int | None = None

    def lessons(self) -> StreamingJob:
        """Build the job for ``live_lessons``: valid, deduplicated lessons."""
        return ingest.ingest_lessons(self._arriving("raw_lessons"), self.warehouse)

    def students(self) -> StreamingJob:
        """Build the job for ``live_students``: each student's latest profile update."""
        return ingest.upsert_students(
            self._arriving("raw_student_updates"), self.warehouse
        )

    def bookings(self) -> StreamingJob:
        """Build the job for ``live_daily_bookings``: lessons and hours per date and country."""
        students = materialise(
            self._fixed.students.select("student_id", "country_code")
        )
        return usage.count_bookings(
            self._arriving("raw_lessons"), students, self.warehouse
        )

    def cycle_usage(self) -> StreamingJob:
        """Build the job for ``live_cycle_usage``: booked and remaining hours per plan."""
        payments = self._arriving("raw_payments")
        lessons = self._arriving("raw_lessons")
        return usage.track_cycle_usage(payments, lessons, self.warehouse, self.settings)

    def overbooking(self) -> StreamingJob:
        """Build the job for ``overbooking_alerts``: plans that exceed their purchased hours."""
        lessons = self._arriving("raw_lessons")
        cycles = materialise(self._fixed.cycles)
        return monitors.alert_overbooking(
            lessons, cycles, self.warehouse, self.settings
        )

    def realised_breakage(self) -> StreamingJob:
        """Build the job for ``live_realised_breakage``: breakage per close date."""
        lessons = self._arriving("raw_lessons")
        cycles = materialise(self._fixed.cycles)
        return monitors.track_realised_breakage(
            lessons, cycles, self.warehouse, self.settings
        )

    @property
    def _fixed(self) -> Models:
        return Models.read(self.warehouse.spark, self.raw_folder, self.settings)

    def _arriving(self, table_name: str) -> DataFrame:
        return stream_raw(
            self.warehouse.spark, self.raw_folder, table_name, self.batch_bytes
        )
