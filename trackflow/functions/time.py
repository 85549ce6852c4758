"""UTC date and timestamp arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

from trackflow.functions import ColumnOrName

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400


def window_index(ts: ColumnOrName, window_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the tumbling window containing a timestamp."""
    return floor(unix_seconds(ts) / window_seconds)


def window_start(ts: ColumnOrName, window_seconds: int) -> Column:
    """Truncate a timestamp to the start of its tumbling window."""
    return timestamp_seconds(window_index(ts, window_seconds) * window_seconds)


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(ts, DAY).cast("int"))


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY)


def add_seconds(ts: ColumnOrName, seconds: int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
