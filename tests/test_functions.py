"""Column expressions against brute force over many date pairs."""

import datetime as dt
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicflow.functions import dates as D
from civicflow.functions import text as T

START = dt.date(1969, 12, 20)
DAYS = [START + dt.timedelta(days=i) for i in range(0, 45)]


def _sundays_between(a, b):
    lo, hi, sign = (a, b, 1) if a <= b else (b, a, -1)
    return sign * sum(1 for i in range(1, (hi - lo).days + 1) if (lo + dt.timedelta(days=i)).weekday() == 6)


def _legacy(a, b):
    dow = lambda d: (d.isoweekday() % 7) + 1  # Sunday = 1 ... Saturday = 7
    return ((b - a).days + 1) - 2 * _sundays_between(a, b) - (dow(a) == 7) - (dow(b) == 7) - (dow(b) == 1)


def _weekdays(a, b):
    if b < a:
        return None
    return sum(1 for i in range((b - a).days + 1) if (a + dt.timedelta(days=i)).weekday() < 5)


@pytest.fixture(scope="module")
def pairs(spark):
    rows = list(itertools.product(DAYS[::2], DAYS))
    return spark.createDataFrame(rows, "a date, b date")


def test_week_boundaries_and_working_days(pairs):
    got = pairs.select(
        "a", "b",
        D.week_boundaries("a", "b").alias("w"),
        D.legacy_working_days("a", "b").alias("legacy"),
        D.business_days("a", "b").alias("exact"),
    ).collect()
    assert len(got) > 900
    for r in got:
        assert r.w == _sundays_between(r.a, r.b), r
        assert r.legacy == _legacy(r.a, r.b), r
        assert r.exact == _weekdays(r.a, r.b), r


@settings(max_examples=30, deadline=None)
@given(st.dates(dt.date(1950, 1, 1), dt.date(2060, 1, 1)), st.integers(-400, 400))
def test_business_days_property(spark, a, delta):
    b = a + dt.timedelta(days=delta)
    r = spark.createDataFrame([(a, b)], "a date, b date").select(D.business_days("a", "b").alias("x")).first()
    assert r.x == _weekdays(a, b)


def test_fiscal_calendar_and_names(spark):
    df = spark.createDataFrame([(dt.date(2023, 9, 30),), (dt.date(2023, 10, 1),), (dt.date(2024, 12, 31),)], "d date")
    got = df.select(
        D.fiscal_year("d").alias("fy"), D.fiscal_month("d").alias("fm"), D.month_name("d").alias("mn"),
        D.day_name("d").alias("dn"),
    ).collect()
    assert [(r.fy, r.fm, r.mn, r.dn) for r in got] == [
        (2023, 12, "September", "Saturday"), (2024, 1, "October", "Sunday"), (2025, 3, "December", "Tuesday"),
    ]


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("CE-1", "Type Of Request: Citizen", " x"), (None, "type of  request staff", ""), ("12AB", " Type Of x", None)],
        "s string, c string, b string",
    )
    got = df.select(
        T.text_before_digit("s").alias("p"),
        T.request_hint("c", None).alias("h"),
        T.is_blank("b").alias("blank"),
        T.source_label(T.request_hint("c"), None).alias("label"),
        T.section_group("s").alias("g"),
    ).collect()
    assert [r.p for r in got] == ["CE-", None, ""]
    assert [r.h for r in got] == ["Request: Citizen", " request staff", None]
    assert [r.blank for r in got] == [False, True, True]
    assert [r.label for r in got] == ["Citizen", "Staff", None]
    assert [r.g for r in got] == ["CE-1", "OTHER", "12AB"]
