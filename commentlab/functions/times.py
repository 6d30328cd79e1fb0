"""UTC time buckets for epoch seconds, using integer arithmetic to avoid the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, pmod, substring_index, when

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# 0001-01-01T00:00:00Z to 9999-12-31T23:59:59Z, inclusive.
VALID_EPOCH_RANGE = -62_135_596_800, 253_402_300_799


def utc_hour(seconds: Column) -> Column:
    """Truncate epoch seconds to the start of the hour."""
    return seconds - pmod(seconds, SECONDS_PER_HOUR)


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    day_start = seconds - pmod(seconds, SECONDS_PER_DAY)
    return date_from_unix_date((day_start / SECONDS_PER_DAY).cast("int"))


def format_utc_day(seconds: Column) -> Column:
    """Format the UTC date as ``yyyy-MM-dd``, or return null outside the years 1 to 9999."""
    return utc_day(when(seconds.between(*VALID_EPOCH_RANGE), seconds)).cast("string")


def utc_month(seconds: Column) -> Column:
    """Format the UTC month as ``yyyy-MM``."""
    return substring_index(utc_day(seconds).cast("string"), "-", 2)
