"""Reports that promise an order return their rows in it."""

import datetime as dt

from civicflow.plans import enforcement as E
from civicflow.plans import permits as P
from tests.conftest import AS_OF


def _key(v):
    return (v is not None, v)  # NULLs first when ascending


def test_monthly_reports_ordered_by_year_and_month(spark, small_dir):
    for job in (E.case_inspection_monthly, E.violation_inspection_monthly):
        rows = job(spark, small_dir, as_of=AS_OF).collect()
        keys = [(r.cal_yr, r.month) for r in rows]
        assert keys == sorted(keys)
    rows = E.violation_cases_monthly(spark, small_dir).collect()
    keys = [(r.cal_yr, r.month, r.month_name, r.case_type, r.code_viol_grp) for r in rows]
    assert keys == sorted(keys)


def test_rankings_ordered_by_count_descending(spark, small_dir):
    rows = E.failed_code_ranking(spark, small_dir).collect()
    keys = [(-r.num_cases, r.case_type, _key(r.failedcode)) for r in rows]
    assert keys == sorted(keys)
    rows = E.residential_violations(spark, small_dir).collect()
    keys = [(-r.num_cases, r.failedcode) for r in rows]
    assert keys == sorted(keys)


def test_permit_reports_ordered_by_dates(spark, small_dir):
    rows = P.open_permit_reviews(spark, small_dir, as_of=AS_OF).collect()
    due = [r.duedttm for r in rows]
    assert due == sorted(due) and len(due) > 0
    rows = P.review_turnaround(spark, small_dir).collect()
    issued = [r.issdttmfmt for r in rows]
    assert issued == sorted(issued, reverse=True) and len(issued) > 0


def test_as_of_is_pinned_from_session_setting(spark, small_dir):
    spark.conf.set("civicflow.as_of", "2024-11-02 12:00:00")
    try:
        a = P.open_permit_reviews(spark, small_dir).collect()
    finally:
        spark.conf.unset("civicflow.as_of")
    b = P.open_permit_reviews(spark, small_dir, as_of=dt.datetime(2024, 11, 2, 12)).collect()
    assert a == b and {r.run_date for r in a} == {dt.date(2024, 11, 2)}
