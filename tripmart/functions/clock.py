"""Conversions between wall-clock times (TIMESTAMP_NTZ), instants (TIMESTAMP) and dates.

Spark's built-in casts between these types use the session time zone. These expressions do not, so
the models produce the same rows in any session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NETWORK_ZONE = "America/New_York"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1_440


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_instant(wall_clock: Column, zone: str = NETWORK_ZONE) -> Column:
    """Convert a wall-clock time in `zone` to an instant.

    An ambiguous time (DST overlap) resolves to its first occurrence. A nonexistent time (DST gap)
    uses the offset from before the transition.
    """
    seconds = (wall_clock - _epoch_ntz()).cast("decimal(18, 6)")
    # Unlike convert_timezone, to_utc_timestamp resolves the zone once rather than per row.
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def to_wall_clock(instant: Column, zone: str = NETWORK_ZONE) -> Column:
    """Convert an instant to the wall-clock time in `zone`."""
    micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def local_date(instant: Column, zone: str = NETWORK_ZONE) -> Column:
    """Return the date of `instant` in `zone`."""
    return to_wall_clock(instant, zone).cast("date")


def at_hour(day: Column, hour: int, zone: str = NETWORK_ZONE) -> Column:
    """Return the instant at which `hour` starts on `day` in `zone`."""
    seconds = F.unix_date(day).cast("long") * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def utc_date(instant: Column) -> Column:
    """Return the date of `instant` in UTC."""
    epoch_days = F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(day: Column) -> Column:
    """Return the instant at which `day` starts in UTC."""
    return at_hour(day, 0, "UTC")


def format_utc(instant: Column) -> Column:
    """Format an instant as `YYYY-MM-DD HH:MM:SS` in UTC."""
    return F.substring(to_wall_clock(instant, "UTC").cast("string"), 1, 19)


def plus_seconds(instant: Column, seconds: int) -> Column:
    """Add `seconds` of elapsed time to an instant."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed whole seconds between two instants, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros, F.lit(MICROS_PER_SECOND))


def is_nonexistent_time(wall_clock: Column, zone: str = NETWORK_ZONE) -> Column:
    """Check whether a wall-clock time falls in a DST gap in `zone`."""
    return to_wall_clock(to_instant(wall_clock, zone), zone) != wall_clock


def is_ambiguous_time(wall_clock: Column, zone: str = NETWORK_ZONE) -> Column:
    """Check whether a wall-clock time falls in a one-hour DST overlap in `zone`."""
    hour_later = plus_seconds(to_instant(wall_clock, zone), SECONDS_PER_HOUR)
    return to_wall_clock(hour_later, zone) == wall_clock


def is_weekend(day: Column) -> Column:
    """Check whether `day` is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if the range is empty."""
    offsets = F.sequence(F.lit(0), F.datediff(end, start))
    return F.when(
        start <= end, F.transform(offsets, lambda offset: F.date_add(start, offset))
    )


def hours_of_day() -> Column:
    """Return the hours 0 to 23 as an array."""
    return F.sequence(F.lit(0), F.lit(23)).cast("array<long>")


def month_number(day: Column) -> Column:
    """Return a month index that is consecutive across years."""
    return F.year(day) * 12 + F.month(day)
