"""Date, duration and timestamp formatting functions independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to its calendar date in ``time_zone``."""
    epoch_days = F.floor(_local_epoch_seconds(timestamp, time_zone) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def days_since_sunday(date_col: Column) -> Column:
    """Return the zero-based day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def sliding_window_end_dates(date_col: Column | str, window_days: int) -> Column:
    """Return the end dates of all ``window_days``-day sliding windows containing ``date_col``."""
    return F.array(*[F.date_add(date_col, offset) for offset in range(window_days)])


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving time transitions."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, truncating any fractional part."""
    return F.call_function("div", micros_between(start, end), F.lit(1_000_000))


def format_display_date(date_col: Column | str) -> Column:
    """Format a date for display to patrons, e.g. ``Feb 05, 2024``."""
    return F.date_format(date_col, "MMM dd, yyyy")


def format_local_timestamp(timestamp: Column | str, time_zone: str) -> Column:
    """Format as local time with its UTC offset: ``2024-01-29 15:05:00+00`` or ``...+05:30``."""
    local_seconds = _local_epoch_seconds(timestamp, time_zone)
    local_time = F.timestamp_add(
        "SECOND", local_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    offset = local_seconds - F.unix_seconds(timestamp)
    hours = F.floor(F.abs(offset) / 3600)
    minutes = F.floor(F.abs(offset) % 3600 / 60)
    return F.concat(
        local_time.cast("string"),
        F.when(offset < 0, "-").otherwise("+"),
        F.lpad(hours.cast("string"), 2, "0"),
        F.when(minutes > 0, F.format_string(":%02d", minutes)).otherwise(""),
    )


def _local_epoch_seconds(timestamp: Column | str, time_zone: str) -> Column:
    """Return the seconds since 1970-01-01 00:00, measured in wall-clock time in ``time_zone``."""
    return F.unix_seconds(
        timestamp if time_zone == "UTC" else F.from_utc_timestamp(timestamp, time_zone)
    )
