"""Clock times, entry hours, entry pay and task durations.

Times of day are stored as text, `HH:MM` or `HH:MM:SS`. Durations are kept in
whole seconds (entries) or microseconds (tasks) and divided only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable time of day: two-digit hour 00-23, minute and optional second 00-59.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"

SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = 3_600_000_000


def seconds_of_day(text: str | Column) -> Column:
    """Seconds since midnight of an `HH:MM[:SS]` text; NULL when unreadable."""
    t = F.col(text) if isinstance(text, str) else text
    ok = t.rlike(TIME_PATTERN)
    hh = F.regexp_extract(t, TIME_PATTERN, 1).cast("int")
    mm = F.regexp_extract(t, TIME_PATTERN, 2).cast("int")
    ss = F.regexp_extract(t, TIME_PATTERN, 4)
    secs = hh * 3600 + mm * 60 + F.when(ss == "", F.lit(0)).otherwise(ss.cast("int"))
    return F.when(ok, secs)


def entry_seconds(clock_in: str | Column = "clock_in_time", clock_out: str | Column = "clock_out_time") -> Column:
    """Clock-out minus clock-in in seconds, on the same day; may be 0 or negative; NULL if unreadable."""
    return (seconds_of_day(clock_out) - seconds_of_day(clock_in)).cast("long")


def entry_pay_units(
    seconds: Column, hourly_rate: str | Column = "hourly_rate", daily_rate: str | Column = "daily_rate"
) -> Column:
    """Pay of one entry times 3600, as an exact decimal with 4 fractional digits.

    hours x hourly_rate when an hourly rate is set (even 0), else the daily rate
    once per entry, else 0. NULL hours with an hourly rate give NULL pay.
    Divide a sum of these by 3600 to get money.
    """
    hourly = F.col(hourly_rate) if isinstance(hourly_rate, str) else hourly_rate
    daily = F.col(daily_rate) if isinstance(daily_rate, str) else daily_rate
    return (
        F.when(hourly.isNotNull(), seconds.cast("decimal(20,0)") * hourly)
        .when(daily.isNotNull(), daily * F.lit(SECONDS_PER_HOUR))
        .otherwise(F.lit(0))
        .cast("decimal(38,4)")
    )


def paid_by_daily_rate(hourly_rate: str = "hourly_rate", daily_rate: str = "daily_rate") -> Column:
    return F.col(hourly_rate).isNull() & F.col(daily_rate).isNotNull()


def task_micros(start: str | Column = "start_datetime", end: str | Column = "end_datetime") -> Column:
    """Elapsed wall-clock time of a task in microseconds, nights included."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def hours_from_seconds(seconds: Column) -> Column:
    return seconds.cast("double") / F.lit(float(SECONDS_PER_HOUR))


def hours_from_micros(micros: Column) -> Column:
    return micros.cast("double") / F.lit(float(MICROS_PER_HOUR))
