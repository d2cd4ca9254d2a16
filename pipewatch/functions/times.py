"""Timestamp arithmetic that is independent of the session time zone.

A *tick* is a fixed-interval boundary, such as every fifth minute, indexed from the Unix epoch.
"""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_extract,
    struct,
    substring,
    timestamp_micros,
    to_csv,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    when,
)

from pipewatch.settings import DEFAULT_DEADLINE, Deadline

# A timestamp column, a column name, or a datetime literal (naive values are treated as UTC).
TimestampLike = Column | str | datetime

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Options that make Spark's JSON and CSV writers emit full ISO 8601 timestamps in UTC.
ISO_UTC_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# ISO 8601 patterns: the full form, and a lenient form capturing date, HH:mm, seconds and offset.
_FULL_ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIME_PATTERN = r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def to_timestamp_column(moment: TimestampLike) -> Column:
    """Convert a ``TimestampLike`` value to a timestamp column."""
    if isinstance(moment, datetime):
        return lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))
    return col(moment) if isinstance(moment, str) else moment


def micros(moment: TimestampLike) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return unix_micros(to_timestamp_column(moment))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def add_duration(moment: TimestampLike, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time transitions."""
    return timestamp_micros(micros(moment) + to_micros(duration))


def elapsed_micros(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the signed number of microseconds from start to end."""
    return micros(end) - micros(start)


def micros_to_minutes(microseconds: Column | str) -> Column:
    """Convert microseconds to fractional minutes."""
    column = col(microseconds) if isinstance(microseconds, str) else microseconds
    return column / to_micros(MINUTE)


def elapsed_minutes(start: TimestampLike, end: TimestampLike) -> Column:
    """Return signed, fractional minutes from start to end. Used for all threshold checks."""
    return micros_to_minutes(elapsed_micros(start, end))


def duration_minutes(start: TimestampLike, end: TimestampLike) -> Column:
    """Return elapsed minutes truncated toward zero, as stored in the task history."""
    return elapsed_minutes(start, end).cast("long").cast("float")


def effective_end(end: TimestampLike, as_of: TimestampLike) -> Column:
    """Return a task's end time, or ``as_of`` if it has not ended yet."""
    return coalesce(to_timestamp_column(end), to_timestamp_column(as_of))


def floor_to_tick(moment: TimestampLike, step: timedelta) -> Column:
    """Return the index of the last tick at or before a timestamp."""
    return floor(micros(moment) / to_micros(step))


def ceil_tick(moment: TimestampLike, step: timedelta) -> Column:
    """Return the index of the first tick at or after a timestamp."""
    return ceil(micros(moment) / to_micros(step))


def tick_to_timestamp(tick: Column | str, step: timedelta) -> Column:
    """Convert a tick index to a timestamp."""
    column = col(tick) if isinstance(tick, str) else tick
    return timestamp_micros(column * to_micros(step))


def floor_timestamp(moment: TimestampLike, step: timedelta) -> Column:
    """Round a timestamp down to the start of its UTC interval, e.g. the hour or quarter hour."""
    return tick_to_timestamp(floor_to_tick(moment, step), step)


def to_utc_date(moment: TimestampLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_to_tick(moment, DAY).cast("int"))


def to_local_date(moment: TimestampLike, time_zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return to_utc_date(from_utc_timestamp(to_timestamp_column(moment), time_zone))


def _micros_since_midnight(time_of_day: time) -> int:
    return to_micros(datetime.combine(datetime.min, time_of_day) - datetime.min)


def past_local_cutoff(
    moment: TimestampLike, deadline: Deadline = DEFAULT_DEADLINE
) -> Column:
    """Check if the local time of day is strictly after the cutoff. Resets at local midnight."""
    local_micros = micros(
        from_utc_timestamp(to_timestamp_column(moment), deadline.zone)
    )
    return pmod(local_micros, to_micros(DAY)) > _micros_since_midnight(deadline.cutoff)


def deadline_on(day: Column | str, deadline: Deadline = DEFAULT_DEADLINE) -> Column:
    """Return the cutoff timestamp for a local date, accounting for daylight saving time."""
    local_micros = unix_date(day) * to_micros(DAY) + _micros_since_midnight(
        deadline.cutoff
    )
    return to_utc_timestamp(timestamp_micros(local_micros), deadline.zone)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would interpret strings without an offset in the session time zone, and would
    accept partial values such as a bare year.
    """

    def extract_group(group: int, default: str) -> Column:
        extracted = regexp_extract(text, _ISO_TIME_PATTERN, group)
        return when(extracted == "", default).otherwise(extracted)

    with_defaults = concat(
        substring(text, 1, 10),
        lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    normalized = when(text.rlike(_FULL_ISO_TIME_PATTERN), text).when(
        text.rlike(_ISO_TIME_PATTERN), with_defaults
    )
    return normalized.try_cast("timestamp")


def format_iso_time(moment: TimestampLike) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2024-04-01T06:00:00.000000+00:00``."""
    return to_csv(struct(to_timestamp_column(moment)), ISO_UTC_OPTIONS)
