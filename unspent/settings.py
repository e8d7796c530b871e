"""Pipeline run configuration."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Parameters for a pipeline run. Business logic never depends on the system clock.

    Attributes:
        as_of: Reporting date. A cycle that ends on or before it is closed.
        cycle_days: Plan duration in days, including the payment date (day 0).
        commission_rate: Fraction of the price earned on a booked hour.
        lookback_days: Days of payments an incremental run reprocesses; defaults to one cycle.
        report_days: Days of history covered by the daily reports.
        retention_days: Days of daily snapshots retained when expiry runs.
        renewal_days: Days after a cycle ends during which a new payment counts as a renewal.
    """

    as_of: date = date(2026, 4, 17)
    cycle_days: int = 28
    commission_rate: Decimal = Decimal("0.20")
    lookback_days: int | None = None
    report_days: int = 90
    retention_days: int = 90
    renewal_days: int = 7

    def __post_init__(self) -> None:
        if min(self.cycle_days, self.renewal_days) < 1:
            raise ValueError("cycle_days and renewal_days must be at least 1")
        if min(self.lookback_days or 0, self.report_days, self.retention_days) < 0:
            raise ValueError(
                "lookback_days, report_days and retention_days must not be negative"
            )
        if (
            not isinstance(self.commission_rate, Decimal)
            or not 0 <= self.commission_rate <= 1
        ):
            raise ValueError("commission_rate must be a Decimal between 0 and 1")

    def days_ago(self, days: int) -> date:
        """Return the as-of date minus ``days``."""
        return self.as_of - timedelta(days=days)

    @property
    def last_day(self) -> int:
        """The zero-based index of a cycle's last day."""
        return self.cycle_days - 1

    @property
    def lookback_start(self) -> date:
        """The earliest payment date that an incremental run reprocesses."""
        return self.days_ago(
            self.cycle_days if self.lookback_days is None else self.lookback_days
        )

    @property
    def report_start(self) -> date:
        """The first date of the daily reports."""
        return self.days_ago(self.report_days)

    @property
    def retention_start(self) -> date:
        """The earliest snapshot date retained after expiry."""
        return self.days_ago(self.retention_days)

    def first_start_covering(self, day: date) -> date:
        """Return the earliest start date of a cycle that includes ``day``."""
        return date.fromordinal(max(day.toordinal() - self.last_day, 1))

    def end_of_cycle(self, start: date) -> date:
        """Return the last day of the cycle that begins on ``start``."""
        return date.fromordinal(
            min(start.toordinal() + self.last_day, date.max.toordinal())
        )


DEFAULTS = Settings()
