"""Arithmetic on timestamps and dates."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.values import as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_MICROSECOND = timedelta(microseconds=1)
_REFERENCE_MONDAY = "0001-01-01"


class Period(NamedTuple):
    """An inclusive date range."""

    first_day: date
    last_day: date

    def days(self) -> set[str]:
        """Return every date in the range as `yyyy-MM-dd`."""
        n_days = (self.last_day - self.first_day).days + 1
        return {(self.first_day + n * DAY).isoformat() for n in range(n_days)}


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`."""
    return floor_div(F.unix_micros(timestamp), width // _MICROSECOND)


def ceil_to_minute(timestamp: Column | str) -> Column:
    """Return the first whole minute at or after `timestamp`."""
    return F.date_trunc("minute", as_column(timestamp) + F.lit(MINUTE - _MICROSECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1_000_000)


def is_within_interval(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Return whether `end` is at most `interval` after `start`; false if either is null."""
    gap_micros = F.unix_micros(end) - F.unix_micros(start)
    return F.coalesce(gap_micros <= interval // _MICROSECOND, F.lit(False))


def count_weekend_days(first_day: Column, last_day: Column) -> Column:
    """Count the Saturdays and Sundays in an inclusive date range."""

    def count_before(day: Column) -> Column:
        days = F.datediff(day, F.lit(_REFERENCE_MONDAY))
        return 2 * floor_div(days, 7) + F.greatest(days % 7 - 5, F.lit(0))

    return count_before(F.date_add(last_day, 1)) - count_before(first_day)
