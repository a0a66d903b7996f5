"""Calendar functions for ``date`` and ``timestamp_ntz`` columns.

``date_format`` and ``timestampdiff`` convert through the session time zone and shift times in the
daylight saving gap. These functions avoid that by using casts and interval arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, array_lookup, as_column

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_calendar_date(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return array_lookup(WEEKDAY_NAMES, F.weekday(day))


def year_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return F.substring(to_calendar_date(day).cast("string"), 1, 7)


def timestamp_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(as_column(moment).cast("string"), 1, 19)


def epoch_hours(moment: ColumnOrName) -> Column:
    """Return the number of whole wall-clock hours since the Unix epoch."""
    return F.unix_date(to_calendar_date(moment)).cast("bigint") * 24 + F.hour(moment)


def epoch_micros(moment: ColumnOrName) -> Column:
    """Return the number of wall-clock microseconds since the Unix epoch."""
    return (
        (as_column(moment) - F.expr(_EPOCH)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert whole seconds since the Unix epoch to a ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", as_column(seconds).cast("bigint"), F.expr(_EPOCH))
