"""Arithmetic on wall-clock timestamps (`timestamp_ntz`).

`date_trunc` and `unix_timestamp` use the session time zone, which shifts timestamps that fall in a
daylight-saving gap. The functions in this module are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600

# The calendar has no year 0.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(timestamp: Column) -> Column:
    """Return the whole seconds elapsed since 0001-01-01 00:00:00, the earliest valid timestamp."""
    return (timestamp - F.expr(_ORIGIN)).cast("bigint")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add the given number of seconds to `timestamp`."""
    return timestamp + F.expr("INTERVAL 1 SECOND") * seconds


def interval_start(timestamp: Column, interval_seconds: int) -> Column:
    """Round `timestamp` down to the start of its fixed-length interval, with intervals aligned to midnight."""
    return add_seconds(
        F.expr(_ORIGIN),
        F.floor(to_seconds(timestamp) / interval_seconds) * interval_seconds,
    )


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret `timestamp` as a UTC instant, truncated to whole seconds. Watermarks require an instant."""
    return F.timestamp_seconds(to_seconds(timestamp) - to_seconds(F.expr(_EPOCH)))


def to_timestamp_ntz(instant: Column) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC. This is the inverse of `to_utc_instant`."""
    return add_seconds(F.expr(_EPOCH), F.unix_seconds(instant))
