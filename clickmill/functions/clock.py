"""Date and time expressions over epoch seconds, independent of the session time zone."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    signum,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickmill.presets import FIRST_PERIOD, MONTH_DAYS

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# The Gregorian calendar repeats every 400 years, including weekdays.
GREGORIAN_CYCLE_SECONDS = 146_097 * DAY_SECONDS

# Limit times to about 200,000 years from the epoch to avoid timestamp overflow.
_MAX_CLOCK_SECONDS = 500 * GREGORIAN_CYCLE_SECONDS
_MAX_DAYS = 2**31 - 1


def to_local_seconds(seconds: Column, zone: str = "UTC") -> Column:
    """Shift epoch seconds so that reading them as UTC gives the local time in `zone`.

    Accepts any 64-bit value. Out-of-range values keep every date and time field except the year.
    """
    in_range = seconds.between(-_MAX_CLOCK_SECONDS, _MAX_CLOCK_SECONDS)
    seconds = when(in_range, seconds).otherwise(
        pmod(seconds, lit(GREGORIAN_CYCLE_SECONDS)) + GREGORIAN_CYCLE_SECONDS
    )
    if zone == "UTC":
        return seconds
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone))


def log_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date, clamped to the representable date range."""
    days = floor(seconds / DAY_SECONDS).try_cast("int")
    return date_from_unix_date(
        coalesce(days, (signum(seconds) * _MAX_DAYS).cast("int"))
    )


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return floor(pmod(seconds, lit(DAY_SECONDS)) / HOUR_SECONDS).cast("int")


def hour_start(seconds: Column) -> Column:
    """Truncate epoch seconds to the start of the hour."""
    return seconds - pmod(seconds, lit(HOUR_SECONDS))


def unwrap_day_of_month(
    day: Column, first_day: int = FIRST_PERIOD, month_days: int = MONTH_DAYS
) -> Column:
    """Number days across one month boundary, treating days before `first_day` as next month's."""
    return when(day < first_day, day + month_days).otherwise(day)


def appearance_sort_key(src: Column, seconds: Column, identifier: Column) -> Column:
    """Pack (src, seconds, identifier) into a decimal sort key, for times within a billion years.

    `min` over a number can use hash aggregation, whereas `min` over a struct requires a sort.
    """
    src_time_key = (src.cast("long") * 10**17 + seconds).cast("decimal(18, 0)")
    return src_time_key * lit(Decimal(2**64)) + identifier
