"""Timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from perfdelta.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

# Unix timestamps of the first second of year 1 and the last second of year 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def from_epoch(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(*EPOCH_RANGE), seconds))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    epoch_day = floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    return F.trunc(F.date_from_unix_date(epoch_day), "month")
