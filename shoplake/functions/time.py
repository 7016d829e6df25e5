"""Time conversions that do not depend on the session time zone.

Days are UTC days computed from epoch arithmetic, and date-time texts are read
with an explicit UTC offset, so results are the same whatever zone the session
renders in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400


def _date(days: Column) -> Column:
    """The date so many days after 1970-01-01; null outside the years 1 to 9999."""
    return F.date_from_unix_date(F.when(days.between(-719162, 2932896), days).try_cast("int"))


def utc_date_from_millis(ms: Column) -> Column:
    return _date(F.floor(ms / F.lit(MS_PER_DAY)))


def utc_date_from_seconds(seconds: Column) -> Column:
    return _date(F.floor(seconds / F.lit(SECONDS_PER_DAY)))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return utc_date_from_seconds(F.unix_seconds(ts))


def utc_hour_text(ts: Column) -> Column:
    """Two-digit UTC hour of a timestamp, ``00`` to ``23``."""
    hour = F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def parse_utc_datetime(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Read ``text`` in ``pattern`` as a UTC instant; null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def yyyymmdd(day: Column) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0"))


def date_from_yyyymmdd(text: Column) -> Column:
    return F.try_to_date(text, "yyyyMMdd")
