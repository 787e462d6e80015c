"""Periods as whole hours or days since the Unix epoch, independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class Grain:
    """A time granularity for bucketing timestamps into periods.

    Period numbers count units of `unit_hours` since the epoch. A period spans `length` units and
    is identified by its first unit. `anchor` is any valid period number and sets the alignment.
    """

    name: str
    unit_hours: int
    length: int = 1
    anchor: int = 0

    @property
    def unit_seconds(self) -> int:
        return self.unit_hours * 3600

    def day_of(self, period: int) -> int:
        """Return the epoch day on which a period starts."""
        return period * self.unit_hours // HOURS_PER_DAY

    def first_period_of(self, day: int) -> int:
        """Return the first hourly or daily period of an epoch day."""
        return day * HOURS_PER_DAY // self.unit_hours

    def closing_hour_of(self, period: int) -> int:
        """Return the exclusive end of a period as an epoch hour."""
        return (period + self.length) * self.unit_hours


HOURLY = Grain("hourly", 1)
DAILY = Grain("daily", HOURS_PER_DAY)
WEEKLY = Grain(
    "weekly", HOURS_PER_DAY, DAYS_PER_WEEK, anchor=4
)  # Epoch day 4 was a Monday.

TIMEFRAMES = {grain.name: grain for grain in (HOURLY, DAILY)}


def period_of(timestamp: str, grain: Grain) -> Column:
    """Return the period containing a timestamp."""
    epoch_unit = f"floor(unix_seconds({timestamp}) / {grain.unit_seconds})"
    if grain.length == 1:
        return expr(epoch_unit)
    return expr(f"{epoch_unit} - pmod({epoch_unit} - {grain.anchor}, {grain.length})")


def period_start(period: str, grain: Grain) -> Column:
    """Return the start timestamp of a period."""
    return expr(f"timestamp_seconds(({period}) * {grain.unit_seconds})")


def period_day(period: str, grain: Grain) -> Column:
    """Return the epoch day on which a period starts."""
    return expr(f"floor(({period}) * {grain.unit_hours} / {HOURS_PER_DAY})")


def closing_hour(period: str, grain: Grain) -> Column:
    """Return the exclusive end of a period as an epoch hour."""
    return expr(f"({period} + {grain.length}) * {grain.unit_hours}")


def relative_period(now: datetime | None, grain: Grain, offset: int = 0) -> int:
    """Return the period containing `now`, shifted by `offset` periods.

    Uses the system clock if `now` is None. Naive datetimes are treated as UTC.
    """
    now = now or datetime.now(UTC)
    epoch_unit = int(
        now.replace(tzinfo=now.tzinfo or UTC).timestamp() // grain.unit_seconds
    )
    return (
        epoch_unit - (epoch_unit - grain.anchor) % grain.length + offset * grain.length
    )
