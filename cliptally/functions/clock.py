"""Derive hours, dates and day/night labels from epoch seconds.

All calculations use arithmetic on whole seconds, so they are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = "day"
NIGHT = "night"

# Daytime is 07:00 inclusive to 19:00 exclusive.
FIRST_DAY_HOUR = 7
LAST_DAY_HOUR = 18

_START_OF_YEAR_1 = -62_135_596_800.0
_END_OF_YEAR_9999 = 253_402_300_800.0
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def is_valid_timestamp(timestamp: Column) -> Column:
    """Check whether epoch seconds fall in years 1-9999; NaN and epoch milliseconds do not."""
    return (timestamp >= _START_OF_YEAR_1) & (timestamp < _END_OF_YEAR_9999)


def epoch_second(timestamp: Column) -> Column:
    """Floor a timestamp to whole seconds, or return null if it is invalid."""
    return F.when(is_valid_timestamp(timestamp), F.floor(timestamp))


def hour_of_day(timestamp: Column, zone: str = "UTC") -> Column:
    """Return the local hour (0-23) in `zone`, or null if the timestamp is invalid."""
    seconds = epoch_second(timestamp)
    if zone != "UTC":
        seconds = F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(seconds), zone)
        )
    return (F.pmod(seconds, _SECONDS_PER_DAY) / _SECONDS_PER_HOUR).cast("int")


def day_night(timestamp: Column, zone: str = "UTC") -> Column:
    """Return 'day' or 'night' in `zone`. Invalid timestamps yield null, never 'night'."""
    is_daytime = hour_of_day(timestamp, zone).between(FIRST_DAY_HOUR, LAST_DAY_HOUR)
    return F.when(
        is_valid_timestamp(timestamp), F.when(is_daytime, DAY).otherwise(NIGHT)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date for epoch seconds, or null if the timestamp is invalid."""
    return _epoch_second_to_date(epoch_second(timestamp))


def utc_date_of_instant(instant: Column) -> Column:
    """Return the UTC date for a `TimestampType` column."""
    return _epoch_second_to_date(F.unix_seconds(instant))


def _epoch_second_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))
