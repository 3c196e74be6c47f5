"""Trading calendar expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.settings import DAILY, WEEKDAY_RULES

_FRIDAY = 4


def is_friday(day: Column | str = "trade_date") -> Column:
    return F.weekday(day) == _FRIDAY


def week_end(day: Column | str = "trade_date") -> Column:
    """Return the Friday ending the date's Saturday-to-Friday week, even if it is a holiday."""
    return F.next_day(F.date_sub(day, 1), "FRI")


def is_rebalance_date(rule: Column, day: Column | str = "trade_date") -> Column:
    """Return true every day for the daily rule, otherwise only on the rule's weekday.

    A rebalance that falls on a holiday is not rolled to another date.
    """
    weekday = F.array_position(F.lit(list(WEEKDAY_RULES)), rule) - 1
    return (rule == DAILY) | (F.weekday(day) == weekday)


def format_midnight_timestamp(day: Column | str) -> Column:
    """Format the date as `yyyy-MM-dd 00:00:00`, as used in snapshots and position files."""
    day = F.col(day) if isinstance(day, str) else day
    return F.concat(day.cast("string"), F.lit(" 00:00:00"))


def time_since_epoch(utc_time: Column | str, unit: str = "SECOND") -> Column:
    """Return the time since the Unix epoch, in `unit`, for a `timestamp_ntz` holding UTC."""
    return F.timestamp_diff(unit, F.lit("1970-01-01").cast("timestamp_ntz"), utc_time)
