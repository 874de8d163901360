"""Day and month arithmetic as native Column expressions.

Two notions of "days" coexist in lifetime value work and must not be mixed:

* ``elapsed_days`` -- whole 24-hour periods between two instants, truncated
  toward zero (23:00 to 01:00 two days later is 1 day).
* ``calendar_days`` -- the number of date boundaries between two calendar
  dates, ignoring the time of day (the same example is 2 days).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end).cast("bigint")


def calendar_days(start: Column, end: Column) -> Column:
    """Date boundaries between the calendar dates of ``start`` and ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` text of a timestamp's calendar month."""
    return F.date_format(ts, "yyyy-MM")


def month_end(ts: Column) -> Column:
    """Last calendar day of the timestamp's month, as a DATE."""
    return F.last_day(F.to_date(ts))


def days_before(ts: Column, days: int) -> Column:
    """``ts`` moved back exactly ``days`` 24-hour days, keeping the time of day."""
    return ts - F.make_dt_interval(F.lit(days))
