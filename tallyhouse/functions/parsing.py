"""Lenient parsing of timestamps and numbers from external sources. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

# An ISO 8601 calendar date, extended or basic, with an optional time of any precision and offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?)?\z"
)
# The other two ISO 8601 date formats: week date (week and weekday) and ordinal date (day of year).
_WEEK_OR_ORDINAL_DATE_PATTERN = r"^(\d{4})-?(?:W(\d\d)-?([1-7])|(\d{3}))((?:[T ].*)?)\z"
_FULL_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_OMITTED_TIME_PART_PATTERN = r"(?<=[ :.])(?=[:.U])"
_NUMBER_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\s*$"
)


def iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp. A missing offset means UTC, regardless of session time zone."""
    text = as_column(text)
    calendar_text = F.when(
        text.rlike(_WEEK_OR_ORDINAL_DATE_PATTERN), _normalize_to_calendar_date(text)
    ).otherwise(text)
    extended_text = F.regexp_replace(
        calendar_text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6.$7UTC$8"
    )
    padded_text = F.regexp_replace(extended_text, _OMITTED_TIME_PART_PATTERN, "0")
    timestamp_text = F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        calendar_text.rlike(_ISO_TIMESTAMP_PATTERN), padded_text
    )
    return timestamp_text.try_cast("timestamp")


def _normalize_to_calendar_date(text: Column) -> Column:
    """Convert a week or ordinal date to a calendar date, or null if out of range for the year."""
    year, week, weekday, day_of_year = (
        F.regexp_extract(text, _WEEK_OR_ORDINAL_DATE_PATTERN, group).try_cast("int")
        for group in range(1, 5)
    )
    fourth_of_january = F.make_date(year, F.lit(1), F.lit(4))
    week_date = F.date_add(F.trunc(fourth_of_january, "week"), 7 * week + weekday - 8)
    ordinal_date = F.date_add(fourth_of_january, day_of_year - 4)
    calendar_date = F.when(F.weekofyear(week_date) == week, week_date).when(
        F.year(ordinal_date) == year, ordinal_date
    )
    return F.concat(
        calendar_date.cast("string"),
        F.regexp_extract(text, _WEEK_OR_ORDINAL_DATE_PATTERN, 5),
    )


def is_number(text: ColumnOrName) -> Column:
    """Check whether the text represents a decimal number, infinity or NaN."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def finite_number(text: ColumnOrName) -> Column:
    """Parse the text as a double, returning null for invalid or non-finite values."""
    number = as_column(text).try_cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(is_number(text) & (F.abs(number) < float("inf")), number)
