"""UTC time arithmetic on epoch microseconds.

Buckets are computed from epoch microseconds rather than from session-zone
dates, so a day, week or month is always the UTC one whatever the session says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 86_400
DAY_MICROS = DAY_SECONDS * MICROS_PER_SECOND
MINUTE_MICROS = 60 * MICROS_PER_SECOND
HOUR_MICROS = 3_600 * MICROS_PER_SECOND


def days(n: float) -> int:
    """``n`` days of 86,400 seconds, in microseconds."""
    return int(round(n * DAY_MICROS))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 UTC of a timestamp."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def bucket_of(micros: Column | str, width_micros: int) -> Column:
    """Index of the ``width_micros``-wide bucket holding ``micros`` (floor division).

    Integer arithmetic throughout: subtracting the non-negative remainder leaves
    an exact multiple, so integral division is exact for every long, even
    beyond the 2^53 where a double stops holding each microsecond.
    """
    m = F.col(micros) if isinstance(micros, str) else micros
    width = F.lit(width_micros).cast("long")
    return F.call_function("div", m - F.pmod(m, width), width)


def utc_day_number(micros: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of an epoch-microsecond value."""
    return bucket_of(micros, DAY_MICROS)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(utc_day_number(epoch_micros(ts)).cast("int"))


def week_start(ts: Column | str) -> Column:
    """Monday of the UTC week of a timestamp (1970-01-01 was a Thursday)."""
    day = utc_day_number(epoch_micros(ts))
    return F.date_from_unix_date((day - F.pmod(day + F.lit(3), F.lit(7))).cast("int"))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_instant(year: int, month: int = 1, day: int = 1, hour: int = 0) -> Column:
    """A timestamp literal at a UTC wall-clock time (foldable, so it reaches Parquet filters)."""
    return F.lit(datetime(year, month, day, hour, tzinfo=timezone.utc))


def dates_in(col: str, day_numbers: list) -> Column:
    """``col`` (a DATE) is one of the given days, each as a number of days since 1970-01-01.

    Meant for a partition column: the condition names only ``col``, so Spark
    reads just the matching folders. Day numbers rather than Python dates,
    because a time in milliseconds read as seconds lands tens of thousands of
    years ahead, beyond what Python dates hold. ``None`` selects NULL dates
    (Spark's default partition).
    """
    present = [d for d in day_numbers if d is not None]
    cond = F.unix_date(col).isin(present) if present else F.lit(False)
    return cond | F.col(col).isNull() if len(present) < len(day_numbers) else cond


def distinct_day_numbers(df: DataFrame, col: str) -> list:
    """The distinct values of DATE column ``col`` as day numbers, collected to the driver.

    Only for columns bounded by the calendar (days or months touched by a batch).
    """
    return [r[0] for r in df.select(F.unix_date(col)).distinct().collect()]
