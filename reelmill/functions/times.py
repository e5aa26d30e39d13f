"""Parse Unix timestamps and derive UTC dates and months, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, month, trunc, when, year

from reelmill.functions.text import as_column

TIMESTAMP = r"^[0-9]{1,10}\z"
SECONDS_PER_DAY = 86_400


def is_valid_timestamp(text: Column | str) -> Column:
    """Check whether the text is one to ten digits. Longer values are milliseconds or malformed."""
    return as_column(text).rlike(TIMESTAMP)


def parse_unix_seconds(text: Column | str) -> Column:
    """Parse a timestamp as Unix epoch seconds, or return null if it is invalid."""
    return when(is_valid_timestamp(text), as_column(text).try_cast("bigint"))


def utc_day(seconds: Column | str) -> Column:
    return date_from_unix_date(floor(as_column(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_month(seconds: Column | str) -> Column:
    """Truncate epoch seconds to the first day of the UTC month."""
    return trunc(utc_day(seconds), "month")


def month_number(date: Column | str) -> Column:
    """Return the month index since year zero, for computing differences in calendar months."""
    return year(date) * 12 + month(date)
