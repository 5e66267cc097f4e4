"""UTC timestamp arithmetic based on the Unix epoch, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_divide(micros: Column, divisor: int) -> Column:
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(divisor)), F.lit(divisor)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods. The result is often one less than the difference in calendar days."""
    return _floor_divide(micros_between(start, end), MICROS_PER_DAY)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return _floor_divide(F.unix_micros(timestamp), MICROS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        _floor_divide(F.unix_micros(timestamp), MICROS_PER_DAY)
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def utc_quarter(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar quarter in UTC."""
    return F.trunc(utc_date(timestamp), "quarter")


def as_utc_timestamp(value: Column) -> Column:
    """Interpret a date (at midnight) or a timezone-naive timestamp as a UTC timestamp."""
    return F.concat(value.cast("timestamp_ntz").cast("string"), F.lit("Z")).cast(
        "timestamp"
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, including any fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
