"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
SECONDS_PER_HOUR = 3600
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def epoch_hour(ts: Column | str = "ts") -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR)


def from_epoch_hour(hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_seconds(hour.cast("bigint") * SECONDS_PER_HOUR)


def hour_start(ts: Column | str = "ts") -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_hour(epoch_hour(ts))


def is_on_the_hour(ts: Column | str = "ts") -> Column:
    """Return whether a timestamp falls exactly on the hour."""
    return F.unix_micros(ts) % MICROS_PER_HOUR == 0


def hour_of_day(ts: Column | str = "ts") -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(epoch_hour(ts), F.lit(HOURS_PER_DAY)).cast("int")


def utc_date(ts: Column | str = "ts") -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(F.floor(epoch_hour(ts) / HOURS_PER_DAY).cast("int"))


def day_of_week(ts: Column | str = "ts") -> Column:
    """Return the UTC day of the week, where Monday is 0."""
    return F.weekday(utc_date(ts))


def hour_of_week(ts: Column | str = "ts") -> Column:
    """Return the number of whole hours since Monday 00:00 UTC."""
    return hour_of_day(ts) + HOURS_PER_DAY * day_of_week(ts)


def add_hours(ts: Column | str, hours: Column) -> Column:
    """Add a whole number of hours to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + hours * MICROS_PER_HOUR)
