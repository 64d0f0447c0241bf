"""Date and time expressions for wall-clock values, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Build a `timestamp_ntz` literal, at midnight for a date. `F.lit` would apply a time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first of the month. Group by this before formatting to shuffle less data."""
    return F.trunc(F.to_date(timestamp), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def format_month(timestamp: Column | str) -> Column:
    """Format the month, e.g. `2023-01`."""
    return F.date_format(month_start(timestamp), "yyyy-MM")


def format_quarter(timestamp: Column | str) -> Column:
    """Format the quarter, e.g. `2023-Q1`."""
    return F.date_format(month_start(timestamp), "yyyy-'Q'Q")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp with fractional seconds truncated, e.g. `2023-01-31 23:59:59`.

    `date_format` would shift times that fall in a daylight saving gap of the session time zone.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading `yyyy-MM-dd` date in `text`, or return null. UTC offsets are ignored."""
    prefix = F.substring(text, 1, 10)
    return F.when(prefix.rlike(_DATE_PATTERN), prefix.try_cast("date"))


def extract_timestamp_prefix(text: Column | str) -> Column:
    """Return the leading `yyyy-MM-dd HH:mm:ss` in `text` as a string if valid, otherwise null."""
    prefix = F.substring(text, 1, 19)
    return F.when(
        prefix.rlike(_TIMESTAMP_PATTERN) & prefix.try_cast("timestamp_ntz").isNotNull(),
        prefix,
    )


def weekdays_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the weekdays (Monday to Friday) strictly between two distinct dates."""
    return (
        _weekdays_before(end_date) - _weekdays_before(F.date_add(start_date, 1))
    ).cast("int")


def _weekdays_before(day: Column | str) -> Column:
    whole_weeks = F.floor(F.datediff(day, F.lit(date.fromisocalendar(2001, 1, 1))) / 7)
    return whole_weeks * 5 + F.least(F.weekday(day), F.lit(5))
