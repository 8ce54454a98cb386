"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``YYYY-MM-DD HH:MM:SS`` format, returning null for invalid values."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def week_end(timestamp: ColumnOrName) -> Column:
    """Return the last day of the timestamp's Monday-to-Sunday week."""
    day = F.to_date(timestamp)
    return F.date_add(day, 6 - F.weekday(day))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(F.to_date(timestamp)) >= 5


def within_days(timestamp: ColumnOrName, start_date: str, end_date: str) -> Column:
    """Check whether a timestamp is in an inclusive date range. Uses a range filter to allow predicate pushdown."""
    end_exclusive = F.date_add(F.lit(end_date), 1).cast("timestamp_ntz")
    return (as_column(timestamp) >= F.lit(start_date).cast("timestamp_ntz")) & (
        as_column(timestamp) < end_exclusive
    )
