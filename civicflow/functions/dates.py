"""Calendar expressions.

The fiscal year starts on 1 October: October-December belong to the next
fiscal year. Day and month names are English regardless of the JVM locale
(Spark formats dates with a fixed US locale).

Working days come in two flavours:

* ``legacy_working_days`` reproduces the long-standing report formula:
  inclusive days, minus two per week boundary crossed (Saturday to Sunday),
  minus one each for a Saturday start, a Saturday end and a Sunday end. It is
  off at weekends but it is what published turnaround figures used.
* ``business_days`` is the true count of Monday-Friday dates in a span.

Both are closed-form integer expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.text import col


def ts_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal (constant-folded by Catalyst)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: _dt.date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def fiscal_year(d: Column | str) -> Column:
    d = col(d)
    return F.year(d) + F.when(F.month(d) >= 10, F.lit(1)).otherwise(F.lit(0))


def fiscal_month(d: Column | str) -> Column:
    m = F.month(col(d))
    return F.when(m >= 10, m - 9).otherwise(m + 3)


def fiscal_year_start(fy: int) -> _dt.datetime:
    """First instant of fiscal year ``fy`` (1 October of the previous year)."""
    return _dt.datetime(fy - 1, 10, 1)


def month_name(d: Column | str) -> Column:
    return F.date_format(col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    return F.date_format(col(d), "EEEE")


def month_name_of(month: Column | str) -> Column:
    """English name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), col(month), F.lit(1)), "MMMM")


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Signed number of midnights between two dates or timestamps."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def week_boundaries(start: Column | str, end: Column | str) -> Column:
    """Signed number of Saturday-to-Sunday boundaries crossed from start to end
    (the Sundays in (start, end], negated when end < start)."""
    # unix_date 0 is a Thursday; (n + 4) / 7 steps up on each Sunday.
    def week(d):
        return F.floor((F.unix_date(F.to_date(col(d))) + 4) / 7)

    return (week(end) - week(start)).cast("int")


def _dow(d: Column | str) -> Column:
    return F.dayofweek(F.to_date(col(d)))  # Sunday = 1 ... Saturday = 7


def legacy_working_days(start: Column | str, end: Column | str) -> Column:
    """The report formula for working days between two dates (see module doc)."""
    start_d, end_d = F.to_date(col(start)), F.to_date(col(end))
    return (
        (F.datediff(end_d, start_d) + 1)
        - 2 * week_boundaries(start_d, end_d)
        - F.when(_dow(start_d) == 7, 1).otherwise(0)
        - F.when(_dow(end_d) == 7, 1).otherwise(0)
        - F.when(_dow(end_d) == 1, 1).otherwise(0)
    ).cast("int")


def _weekdays_before(k: Column) -> Column:
    # Monday-Friday dates among day numbers [0, k) where day 0 is a Monday.
    return 5 * F.floor(k / 7) + F.least(F.pmod(k, F.lit(7)), F.lit(5))


def business_days(start: Column | str, end: Column | str) -> Column:
    """Monday-Friday dates from start through end inclusive; NULL when the
    span is reversed or an input is NULL."""
    start_d, end_d = F.to_date(col(start)), F.to_date(col(end))
    # unix_date + 3 puts Mondays at multiples of 7.
    ks = F.unix_date(start_d) + 3
    ke = F.unix_date(end_d) + 3
    count = (_weekdays_before(ke + 1) - _weekdays_before(ks)).cast("int")
    return F.when(end_d >= start_d, count)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` (zone-less timestamps), the
    same in every session time zone: whole days between the dates plus the
    difference of the times of day. (Differences that pass through the
    session zone, like ``timestampdiff``, gain or lose an hour across a
    daylight-saving change.)"""
    s, e = col(start), col(end)
    day_secs = F.datediff(F.to_date(e), F.to_date(s)).cast("double") * 86400.0
    clock = (
        (F.hour(e) - F.hour(s)) * 3600.0
        + (F.minute(e) - F.minute(s)) * 60.0
        + (F.date_part(F.lit("SECOND"), e) - F.date_part(F.lit("SECOND"), s)).cast("double")
    )
    return day_secs + clock


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``seconds_between`` in whole microseconds, so that equal distances
    compare as equal."""
    return F.round(seconds_between(start, end) * 1e6).cast("long")
