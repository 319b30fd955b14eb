"""Permit reports against their independent SQL statements."""

import datetime as dt
import random
from collections import Counter

import pytest

from civicflow.operators import sequences
from civicflow.plans import permits as P
from civicflow.plans import reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import AS_OF

WITH_AS_OF = {
    "review_backlog_by_dept": P.review_backlog_by_dept,
    "reviewer_workload": P.reviewer_workload,
}
NO_AS_OF = {
    "review_turnaround": P.review_turnaround,
    "review_turnaround_exact": P.review_turnaround_exact,
    "permit_classify": P.permit_classify,
    "permit_flag_precedence": P.permit_flag_precedence,
    "address_parcel": P.address_parcel,
    "permit_issuance_monthly": P.permit_issuance_monthly,
    "permit_status_dwell": P.permit_status_dwell,
    "review_on_time_rate": P.review_on_time_rate,
    "staff_directory": P.staff_directory,
    "review_cycles": P.review_cycles,
}


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("name", sorted(WITH_AS_OF))
def test_with_as_of(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same_rows(WITH_AS_OF[name](spark, d, as_of=AS_OF), duck(d, reference_sql(name, AS_OF)))


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("name", sorted(NO_AS_OF))
def test_without_as_of(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same_rows(NO_AS_OF[name](spark, d), duck(d, reference_sql(name)))


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_current_status_table_is_replaced(spark, request, which, scratch_dir):
    import os

    d = request.getfixturevalue(which)
    target = os.path.join(scratch_dir, f"current_status_{which}")
    first = P.permit_current_status(spark, d, target=target)
    assert_same_rows(first, duck(d, reference_sql("permit_current_status")))
    again = P.permit_current_status(spark, d, target=target)
    assert_same_rows(again, duck(d, reference_sql("permit_current_status")))


def test_review_turnaround_keeps_chosen_parcels_only(spark, small_dir):
    counts = duck(
        small_dir,
        "SELECT prclid, count(*) AS n FROM bldgappl WHERE issdttm IS NOT NULL "
        "AND upper(rtrim(substr(apname, 1, 4))) = 'PEXP' "
        "AND upper(rtrim(plansubmittal)) <> 'NO PLANS REQUIRED' AND prclid IS NOT NULL "
        "GROUP BY prclid ORDER BY n DESC, prclid LIMIT 2",
    )
    chosen = list(counts["prclid"])
    got = P.review_turnaround(spark, small_dir, parcel_ids=chosen).count()
    assert got == int(counts["n"].sum()) and got > 0
    assert P.review_turnaround(spark, small_dir, parcel_ids=["no-such-parcel"]).count() == 0


def test_review_turnaround_exact_mode_agrees_with_exact_report(spark, small_dir):
    exact = {r.apno: (r.wrk_days_under_rev, r.wrk_days_to_iss) for r in P.review_turnaround_exact(spark, small_dir).collect()}
    rows = P.review_turnaround(spark, small_dir, mode="exact").collect()
    assert rows
    for r in rows:
        assert (r.wrk_days_under_rev, r.wrk_days_to_iss) == exact[r.apno]


@pytest.mark.parametrize("busy_rows", [5, 10_000])
def test_next_status_times_of_busy_and_other_permits(spark, monkeypatch, busy_rows):
    # Made-up rows: most of permit 1, several at one time, some without a permit or time.
    rng = random.Random(5)
    times = [None, *[dt.datetime(2024, 2, 27) + dt.timedelta(hours=5 * n) for n in range(30)]]
    rows = [(rng.choice([None, 1, 1, 1, 2, 3]), rng.choice("ab"), rng.choice(times)) for _ in range(80)]
    monkeypatch.setattr(sequences, "BUSY_ROWS", busy_rows)
    entries = spark.createDataFrame(rows, "apbldgkey long, code string, statusdttm timestamp_ntz")
    got = sequences.next_time(entries, "apbldgkey", "statusdttm", "next").select(*entries.columns, "next").collect()
    expected = [
        (permit, code, at, min((t for p, _, t in rows if p == permit and t and t > at), default=None))
        for permit, code, at in rows if permit and at
    ]
    assert Counter(tuple(r) for r in got) == Counter(expected)


def test_status_dwell_reads_the_log_once(spark, small_dir):
    dwell = P.permit_status_dwell(spark, small_dir)
    dwell.collect()
    plan = dwell._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1
