"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month, which identifies its billing period."""
    return month_start(utc_date(instant))


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return (F.year(date) * 12 + F.month(date)).cast("long")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries between two dates, e.g. 1 from January 31 to February 1."""
    return month_index(end) - month_index(start)


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def explode_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per month from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds between two timestamps."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed hours truncated toward zero, e.g. 0 from 00:59 to 01:01."""
    return F.call_function("div", elapsed_micros(start, end), F.lit(MICROS_PER_HOUR))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds truncated toward zero."""
    return F.call_function("div", elapsed_micros(start, end), F.lit(MICROS_PER_SECOND))
