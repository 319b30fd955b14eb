"""Results do not depend on the session's time zone or ANSI mode:
timestamps are zone-less and no expression relies on ANSI behaviour."""

import pytest

from civicflow.plans import analytics, enforcement, permits, productivity
from civicflow.plans import reference_sql
from tests.compare import assert_same_frames, duck
from tests.conftest import AS_OF

JOBS = {
    "case_inspection_monthly": lambda s, d: enforcement.case_inspection_monthly(s, d, as_of=AS_OF),
    "permit_status_dwell": permits.permit_status_dwell,
    "review_turnaround": permits.review_turnaround,
    "approvals_by_weekday_hour": lambda s, d: productivity.approvals_by_weekday_hour(s, d, as_of=AS_OF),
    "daily_case_intake_rolling": analytics.daily_case_intake_rolling,
    "cases_at_permitted_addresses": analytics.cases_at_permitted_addresses,
    "inspection_followup_gaps": lambda s, d: analytics.inspection_followup_gaps(s, d, as_of=AS_OF),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("zone,ansi", [("Asia/Kolkata", "false"), ("Pacific/Chatham", "true")])
def test_same_rows_in_other_sessions(spark, small_dir, name, zone, ansi):
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = JOBS[name](spark, small_dir).toPandas()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = duck(small_dir, reference_sql(name, AS_OF))
    assert_same_frames(got, expected)
