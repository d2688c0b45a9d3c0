"""A job's fixed logical run time and the date windows derived from it."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DayWindow:
    """An inclusive date range in a time zone. ``None`` leaves that end unbounded."""

    first_day: date | None
    last_day: date | None
    zone: str = "UTC"

    @property
    def start(self) -> datetime | None:
        """Local midnight on the first day, or ``None`` if there is no lower bound."""
        return self.first_day and self._midnight(self.first_day)

    def covers(self, timestamp_col: str) -> Column:
        """Build a range filter on a timestamp column. Literal bounds allow predicate pushdown."""
        column = F.col(timestamp_col)
        in_window = column.isNotNull()
        if self.first_day is not None:
            in_window &= column >= self.start
        if self.last_day is not None:
            in_window &= column < self._midnight(self.last_day + timedelta(days=1))
        return in_window

    def covers_day(self, day: Column) -> Column:
        """Build a range filter on a date column."""
        in_window = day.isNotNull()
        if self.first_day is not None:
            in_window &= day >= self.first_day
        if self.last_day is not None:
            in_window &= day <= self.last_day
        return in_window

    def __contains__(self, day: date) -> bool:
        return (self.first_day or date.min) <= day <= (self.last_day or date.max)

    def reaching_back(self, days: int) -> DayWindow:
        """Return this window with its start moved ``days`` days earlier."""
        if self.first_day is None:
            return self
        return replace(self, first_day=self.first_day - timedelta(days=days))

    def _midnight(self, day: date) -> datetime:
        return datetime.combine(day, time.min, ZoneInfo(self.zone))


@dataclass(frozen=True)
class Clock:
    """A fixed run timestamp and the library's time zone.

    Jobs read the time from this object, never from the system clock or the Spark session, so
    reruns and backfills are deterministic.
    """

    run_time: datetime
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone or an offset")
        _parse_timezone(self.zone)

    @classmethod
    def at(cls, timestamp: str, zone: str = "UTC") -> Clock:
        """Parse an ISO 8601 timestamp, treating it as local to ``zone`` if it has no offset."""
        parsed = datetime.fromisoformat(timestamp)
        return cls(
            parsed if parsed.tzinfo else parsed.replace(tzinfo=_parse_timezone(zone)),
            zone,
        )

    @classmethod
    def now(cls, zone: str = "UTC") -> Clock:
        """Create a clock at the current time, truncated to the second."""
        return cls(datetime.now(UTC).replace(microsecond=0), zone)

    @property
    def run_date(self) -> date:
        """The run date in the library's time zone."""
        return self.run_time.astimezone(_parse_timezone(self.zone)).date()

    @property
    def run_id(self) -> str:
        """The name under which the run is logged, such as ``2024-01-30T12:00:00Z``."""
        return self.run_time.astimezone(UTC).isoformat().replace("+00:00", "Z")

    @property
    def latest_sunday(self) -> date:
        """The Sunday on or before the run date."""
        return self.day(-(self.run_date.isoweekday() % 7))

    def day(self, offset: int) -> date:
        """Return the date ``offset`` days after the run date."""
        return self.run_date + timedelta(days=offset)

    def window(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DayWindow:
        """Create a date window in the library's time zone."""
        return DayWindow(first_day, last_day, self.zone)

    def shifted(self, delta: timedelta) -> Clock:
        """Return a copy with the run time shifted by ``delta``."""
        return replace(self, run_time=self.run_time + delta)


def _parse_timezone(name: str) -> ZoneInfo:
    try:
        return ZoneInfo(name)
    except KeyError:
        raise ValueError(f"unknown time zone {name!r}") from None


# The built-in queries default to the snapshot time of the sample tables.
SAMPLE_CLOCK = Clock.at("2024-01-30T12:00:00Z")
