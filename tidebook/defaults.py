"""Default dates for the built-in queries, which callers can override.

No job reads the system clock, so every run is reproducible.
"""

from datetime import UTC, date, datetime
from types import MappingProxyType
from typing import NamedTuple

# Reference timestamp for lookback windows, retention and dashboards.
AS_OF = datetime(2025, 1, 10, tzinfo=UTC)

# TVL retention in days by protocol segment. Unlisted segments are retained indefinitely.
RETENTION_DAYS_BY_SEGMENT = MappingProxyType({"CDP": 30, "Lending Pool": 30, "DEX": 7})

# Forecasting models train on data before this date and forecast from this date onward.
FORECAST_FROM = date(2025, 1, 1)

# One-week scoring window for the wallet exit model, which trains on data before the window.
EXIT_SCORING_FROM = date(2024, 12, 27)
EXIT_SCORING_TO = date(2025, 1, 2)


class ScheduledRun(NamedTuple):
    """A scheduled run with logical date `as_of` and input window [`since`, `before`)."""

    as_of: datetime
    since: datetime | None = None
    before: datetime | None = None
    retention_days: int = 0


# An initial full load, then an incremental run a week later with a five-day overlap.
SCHEDULE = (
    ScheduledRun(
        datetime(2025, 1, 6, tzinfo=UTC), before=datetime(2025, 1, 6, 12, tzinfo=UTC)
    ),
    ScheduledRun(
        datetime(2025, 1, 13, tzinfo=UTC),
        datetime(2025, 1, 1, 12, tzinfo=UTC),
        retention_days=30,
    ),
)
