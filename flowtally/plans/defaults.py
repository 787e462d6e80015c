"""Default plan parameters, most of them relative to the reporting time."""

import os
from datetime import UTC, datetime

from flowtally.functions.periods import (
    DAILY,
    HOURLY,
    HOURS_PER_DAY,
    WEEKLY,
    relative_period,
)

# Number of batches used to replay history through incremental and streaming jobs.
DEFAULT_NUM_BATCHES = 3


class Clock:
    """Reporting time, resolved from `now`, then FLOWTALLY_NOW (ISO 8601), then the system clock.

    A scheduler sets FLOWTALLY_NOW so that a rerun reproduces the original run's results.
    """

    def __init__(self, now: datetime | None = None):
        env_now = os.environ.get("FLOWTALLY_NOW")
        self.now = now or (
            datetime.fromisoformat(env_now) if env_now else datetime.now(UTC)
        )

    def hours_ago(self, hours: int) -> int:
        return relative_period(self.now, HOURLY, -hours)

    def days_ago(self, days: int) -> int:
        return relative_period(self.now, DAILY, -days)

    def midnight(self, days_ago: int) -> int:
        """Return the first epoch hour of the day `days_ago` days before the reporting time."""
        return self.days_ago(days_ago) * HOURS_PER_DAY

    def noon(self, days_ago: int) -> datetime:
        return datetime.fromtimestamp(
            (self.midnight(days_ago) + 12) * HOURLY.unit_seconds, UTC
        )

    @property
    def last_week(self) -> int:
        """The epoch day of the previous week's Monday."""
        return relative_period(self.now, WEEKLY, -1)

    @property
    def start_of_last_week(self) -> datetime:
        return datetime.fromtimestamp(self.last_week * DAILY.unit_seconds, UTC)


def value_or_default[T](value: T | None, default: T) -> T:
    return default if value is None else value


def resolve_report_token(token: str | None = None) -> str:
    """Return the token ID or symbol for single-token reports, defaulting to FLOWTALLY_TOKEN."""
    token = value_or_default(token, os.environ.get("FLOWTALLY_TOKEN"))
    if token is None:
        raise ValueError("name a token, or set FLOWTALLY_TOKEN")
    return token
