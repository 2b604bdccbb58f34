"""Arithmetic on UTC TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(to_day(timestamp), "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``, so 23:59:59 to 00:00:01 is one day."""
    return F.datediff(to_day(end), to_day(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (seconds_between(F.expr(_EPOCH), timestamp) * MICROS_PER_SECOND).cast(
        "bigint"
    )


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp."""
    return F.timestamp_add("SECOND", as_column(seconds), F.expr(_EPOCH))


def epoch_to_date(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))
