"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month label formats: "Sep 25", "Sep 2025" and the sortable "2025-09".
SHORT_MONTH_FORMAT = "MMM yy"
LONG_MONTH_FORMAT = "MMM yyyy"
ISO_MONTH_FORMAT = "yyyy-MM"

DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike `F.lit`, this is correct for sentinel dates such as year 1."""
    return F.lit(day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal from a timezone-aware datetime in any year."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ltz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide an integer column, staying exact beyond the precision of a double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def whole_periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Return the number of complete periods between two timestamps."""
    return floor_div(micros_between(start, end), to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds())
    )


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp), "month")
