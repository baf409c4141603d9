"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_MAX_EPOCH_SECONDS = 9_999_999_999


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of the given length."""
    return F.timestamp_seconds(
        floor_divide(F.unix_seconds(timestamp), period_seconds) * period_seconds
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_seconds_to_date(F.unix_seconds(timestamp))


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if negative or longer than ten digits."""
    return F.when(
        seconds.between(0, _MAX_EPOCH_SECONDS), _epoch_seconds_to_date(seconds)
    )


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(floor_divide(seconds, DAY_SECONDS).cast("int"))
