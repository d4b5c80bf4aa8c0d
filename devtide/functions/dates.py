"""Column expressions for date strings and UTC timestamps stored as TIMESTAMP_NTZ."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_MILLISECOND_TIME = _DATE + r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix as a date without time zone conversion, or return null if it is invalid."""
    return F.when(text.rlike(_DATE), F.substring(text, 1, 10).try_cast("date"))


def leading_year(text: Column) -> Column:
    """Return the year of `leading_date`."""
    return F.year(leading_date(text))


def parse_leading_month(text: Column) -> Column:
    """Return `leading_date` truncated to the first day of the month."""
    return month_start(leading_date(text))


def millisecond_time(text: Column) -> Column:
    """Parse a timestamp in the exact format yyyy-MM-ddTHH:mm:ss.SSS, or return null if it is invalid."""
    return F.when(text.rlike(_MILLISECOND_TIME), text.try_cast("timestamp_ntz"))


def month_start(timestamp: Column) -> Column:
    """Truncate a date or UTC timestamp to the first day of the month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_number(date: Column) -> Column:
    """Convert a date to a month index in which consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a `month_number` index to the first day of that month."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch microseconds. A cast would shift it by the session time zone offset."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC TIMESTAMP_NTZ. Inverse of `epoch_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def as_instant(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP_LTZ, which watermarks require."""
    return F.timestamp_micros(epoch_micros(timestamp))


def as_utc_time(instant: Column) -> Column:
    """Convert a TIMESTAMP_LTZ to a UTC TIMESTAMP_NTZ. Inverse of `as_instant`."""
    return from_epoch_micros(F.unix_micros(instant))


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def duration_to_interval(duration: timedelta) -> Column:
    """Convert a duration to a seconds-only interval. A day-time interval would vary with session time zone DST."""
    return F.make_interval(secs=F.lit(Decimal(duration_to_micros(duration)).scaleb(-6)))


def micros_to_seconds(micros: Column) -> Column:
    """Convert non-negative microseconds to seconds, truncating the fractional part."""
    return F.call_function("div", micros, F.lit(1_000_000))


def time_bucket(micros: Column, width: timedelta) -> Column:
    """Round epoch microseconds down to the start of a time bucket of the given width."""
    return micros - F.pmod(micros, F.lit(duration_to_micros(width)))
