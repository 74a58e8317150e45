"""Run configuration: reference time, run ID and business thresholds."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

# End of the reporting period; the default run time for standalone queries called without settings.
PERIOD_CLOSE = datetime(2025, 7, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Parameters that, together with the input data, fully determine a run's output.

    No transformation reads the wall clock, so runs are reproducible.

    Attributes:
        run_time: Timestamp the run uses as the current time. Must be timezone-aware.
        run_id: Identifier added to the bronze rows that the run writes.
        lookback_days: Number of days before today that an incremental run reloads.
        reload_days: Inclusive date range to backfill. Overrides the lookback.
        subscriber_min_orders: Minimum orders, of any status, for a user to count as a subscriber.
        inactivity_days: Maximum days without an order for a user to count as active.
        high_value_revenue: Minimum lifetime revenue for the ``high_value`` segment.
        standard_revenue: Minimum lifetime revenue for the ``standard`` segment.
        calendar_start: Start of the date dimension (inclusive).
        calendar_end: End of the date dimension (exclusive).
    """

    run_time: datetime = PERIOD_CLOSE
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    lookback_days: int = 3
    reload_days: tuple[date, date] | None = None
    subscriber_min_orders: int = 2
    inactivity_days: int = 90
    high_value_revenue: float = 500
    standard_revenue: float = 150
    calendar_start: date = date(2018, 1, 1)
    calendar_end: date = date(2030, 12, 31)

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        if self.lookback_days < 0:
            raise ValueError("lookback_days cannot be negative")
        if self.reload_days and self.reload_days[0] > self.reload_days[1]:
            raise ValueError("the first day to reload is after the last")

    @property
    def today(self) -> date:
        """The UTC date of the run."""
        return self.run_time.astimezone(UTC).date()

    @property
    def window(self) -> tuple[date, date]:
        """The inclusive date range an incremental run reloads. A lookback has no upper bound."""
        return self.reload_days or (
            self.today - timedelta(days=self.lookback_days),
            date.max,
        )
