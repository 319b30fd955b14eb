"""Analytics reports: exact ones against SQL, approximate ones against exact
counts within their stated error, connected components against union-find."""

import datetime as dt
import math
import random

import pytest

from civicflow.plans import analytics as A
from civicflow.plans import reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import AS_OF

WITH_AS_OF = {
    "inspection_followup_gaps": A.inspection_followup_gaps,
    "uninspected_case_backlog": A.uninspected_case_backlog,
    "inspections_completed_monthly": A.inspections_completed_monthly,
}
NO_AS_OF = {
    "duplicate_row_audit": A.duplicate_row_audit,
    "chronic_addresses": A.chronic_addresses,
    "daily_case_intake_rolling": A.daily_case_intake_rolling,
    "hearing_rate_by_violation_group": A.hearing_rate_by_violation_group,
    "case_log_keyword_search": A.case_log_keyword_search,
    "cases_at_permitted_addresses": A.cases_at_permitted_addresses,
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


def test_trailing_counts_on_made_up_address_history(spark):
    from civicflow.operators.sequences import trailing_count_and_last

    # Made-up permit history of two addresses, with permits exactly on the
    # window bounds and two permits at the same instant.
    permits = spark.createDataFrame(
        [
            (1, "2020-01-01 00:00:00", "P1"),
            (1, "2020-06-01 10:00:00", "P2"),
            (1, "2020-06-01 10:00:00", "P0"),
            (1, "2021-01-01 00:00:00", "P3"),
            (2, "2020-03-03 03:03:03", "Q1"),
        ],
        "addrkey long, t string, apno string",
    ).selectExpr("addrkey", "CAST(t AS timestamp_ntz) AS apdttm", "apno")
    cases = spark.createDataFrame(
        [
            (10, 1, "2020-12-31 00:00:00"),  # window starts exactly at P1
            (11, 1, "2021-01-01 00:00:00"),  # P3 exactly at opening
            (12, 1, "2020-06-01 10:00:00"),  # P0/P2 tie at opening
            (13, 1, "2019-01-01 00:00:00"),  # nothing before
            (14, 3, "2020-01-01 00:00:00"),  # address without permits
            (15, 2, "2021-03-03 03:03:04"),  # Q1 one second too old
        ],
        "apcasekey long, addrkey long, t string",
    ).selectExpr("apcasekey", "addrkey", "CAST(t AS timestamp_ntz) AS adddttm")
    got = {
        r.apcasekey: (r.n_events, r.last_tag)
        for r in trailing_count_and_last(
            permits, cases, "addrkey", "apdttm", "apno", "apcasekey", "adddttm", 365 * 86400
        ).collect()
    }
    assert got[10] == (3, "P2")
    assert got[11] == (3, "P3")
    assert got[12] == (3, "P2")
    assert got.get(13, (0, None)) == (0, None)
    assert got.get(14, (0, None)) == (0, None)
    assert got.get(15, (0, None)) == (0, None)


def _trailing_by_pairs(permits, cases, lookback):
    found = {}
    for case, address, opened in cases:
        if address is not None:
            before = [(t, p) for a, t, p in permits if a == address and opened - lookback <= t <= opened]
            n, last = found.get(case, (0, ()))
            found[case] = (n + len(before), max([last, *before]))
    return {case: (n, last[1] if n else None) for case, (n, last) in found.items()}


@pytest.mark.parametrize("busy_rows", [5, 60, 10_000])
def test_trailing_counts_do_not_depend_on_busy_keys(spark, monkeypatch, busy_rows):
    from civicflow.operators import sequences

    # Made-up rows: most at address 1, many at the same times, some without an
    # address; case 100 is listed twice.
    rng = random.Random(3)
    addresses = [None, 1, 1, 1, 1, 2, 2, 3]
    times = [dt.datetime(2020, 2, 1) + dt.timedelta(hours=6 * h) for h in range(60)]
    permits = [(rng.choice(addresses), rng.choice(times), f"P{i:03}") for i in range(120)]
    cases = [(i, rng.choice(addresses), rng.choice(times)) for i in range(60)]
    cases += [(100, 1, times[30]), (100, 1, times[30])]
    monkeypatch.setattr(sequences, "BUSY_ROWS", busy_rows)
    got = sequences.trailing_count_and_last(
        spark.createDataFrame(permits, "addrkey long, apdttm timestamp_ntz, apno string"),
        spark.createDataFrame(cases, "apcasekey long, addrkey long, adddttm timestamp_ntz"),
        "addrkey", "apdttm", "apno", "apcasekey", "adddttm", 5 * 86400,
    )
    counts = {r.apcasekey: (r.n_events, r.last_tag) for r in got.collect()}
    assert counts == _trailing_by_pairs(permits, cases, dt.timedelta(days=5))


def test_addresses_with_few_rows_need_no_totals_per_day(spark, small_dir):
    counts = A.cases_at_permitted_addresses(spark, small_dir)
    counts.collect()
    plan = counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Window [") == 1 and "SortMergeJoin" not in plan


def _union_find_groups(d):
    adds = duck(d, "SELECT DISTINCT addrkey FROM (SELECT addrkey FROM caseinfo UNION ALL SELECT addrkey FROM bldgappl)")
    links = duck(d, "SELECT DISTINCT addrkey, prclid FROM bldgappl WHERE prclid IS NOT NULL")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in adds["addrkey"]:
        find(("a", int(a)))
    for a, p in zip(links["addrkey"], links["prclid"]):
        ra, rp = find(("a", int(a))), find(("p", p))
        if ra != rp:
            parent[ra] = rp
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        addrs = [n[1] for n in nodes if n[0] == "a"]
        parcels = [n for n in nodes if n[0] == "p"]
        for a in addrs:
            out[a] = (min(addrs), len(addrs), len(parcels))
    return out


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_linked_property_groups_match_union_find(spark, request, which):
    d = request.getfixturevalue(which)
    got = {
        r.addrkey: (r.group_addrkey, r.group_addresses, r.group_parcels)
        for r in A.linked_property_groups(spark, d).collect()
    }
    assert got == _union_find_groups(d)


def _within(est, exact, rel):
    if exact < 20:
        return est == exact
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_approx_distinct_addresses(spark, request, which):
    d = request.getfixturevalue(which)
    exact = duck(
        d,
        "SELECT CAST(year(adddttm) + CASE WHEN month(adddttm) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fy, apdesc, "
        "count(*) AS n, count(DISTINCT addrkey) AS a FROM caseinfo GROUP BY 1, 2",
    )
    want = {(r.fy, r.apdesc if isinstance(r.apdesc, str) else None): (r.n, r.a) for r in exact.itertuples()}
    got = {(r.fiscal_yr, r.case_type): (r.num_cases, r.est_addresses) for r in A.approx_distinct_addresses(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, (n, est) in got.items():
        assert n == want[k][0]
        assert _within(est, want[k][1], 0.03), (k, est, want[k][1])


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_approx_distinct_cases_monthly(spark, request, which):
    d = request.getfixturevalue(which)
    exact = duck(d, reference_sql("violation_cases_monthly"))
    want = {(r.cal_yr, r.month, r.case_type, r.code_viol_grp): r.num_cases for r in exact.itertuples()}
    got = {
        (r.cal_yr, r.month, r.case_type, r.code_viol_grp): r.num_cases_est
        for r in A.approx_distinct_cases_monthly(spark, d).collect()
    }
    assert got.keys() == want.keys()
    for k, est in got.items():
        assert _within(est, want[k], 0.05), (k, est, want[k])


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_approx_top_failed_codes(spark, request, which):
    d = request.getfixturevalue(which)
    exact = duck(
        d,
        "SELECT CAST(year(c.adddttm) + CASE WHEN month(c.adddttm) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fy, "
        "f.failedcode, count(DISTINCT c.apcasekey) AS n FROM caseinfo c JOIN casefailed f ON f.casekey = c.apcasekey "
        "WHERE f.failedcode IS NOT NULL GROUP BY 1, 2",
    )
    per_year = {}
    for r in exact.itertuples():
        per_year.setdefault(r.fy, {})[r.failedcode] = r.n
    got = {}
    for r in A.approx_top_failed_codes(spark, d).collect():
        got.setdefault(r.fiscal_yr, []).append((r.rank, r.failedcode, r.est_cases))
    assert got.keys() == per_year.keys()
    for fy, rows in got.items():
        counts = per_year[fy]
        kth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
        assert sorted(r[0] for r in rows) == list(range(1, min(10, len(counts)) + 1))
        listed = {code for _, code, _ in rows}
        for _, code, est in rows:
            assert abs(est - counts[code]) <= 0.02 * counts[code]
            assert counts[code] >= 0.96 * kth
        for code, c in counts.items():
            if c > 1.04 * kth:
                assert code in listed


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
    return got in values[lo - 1 : hi]


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_inspection_lag_quantiles(spark, request, which):
    d = request.getfixturevalue(which)
    lags = duck(d, reference_sql("case_inspection_lag", AS_OF)).merge(
        duck(d, "SELECT apcasekey, apdesc, CAST(year(adddttm) + CASE WHEN month(adddttm) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fy FROM caseinfo"),
        on="apcasekey",
    )
    lags = lags[lags["inspected"]]
    groups = {}
    for r in lags.itertuples():
        groups.setdefault((r.fy, r.apdesc if isinstance(r.apdesc, str) else None), []).append(float(r.lag_days))
    got = A.inspection_lag_quantiles(spark, d, as_of=AS_OF).collect()
    assert {(r.fiscal_yr, r.case_type) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.fiscal_yr, r.case_type)]
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_issuance_turnaround_quantiles(spark, request, which):
    d = request.getfixturevalue(which)
    rows = duck(d, reference_sql("review_turnaround_exact")).merge(
        duck(d, "SELECT apno, CAST(year(issdttm) + CASE WHEN month(issdttm) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fy FROM bldgappl"),
        on="apno",
    )
    rows = rows[rows["wrk_days_to_iss"].notna()]
    groups = {}
    for r in rows.itertuples():
        groups.setdefault((r.appl_type, r.fy), []).append(float(r.wrk_days_to_iss))
    got = A.issuance_turnaround_quantiles(spark, d).collect()
    assert {(r.appl_type, r.fiscal_yr) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.appl_type, r.fiscal_yr)]
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)


def test_components_on_a_long_chain(spark):
    from civicflow.operators.graph import linked_property_groups

    # A made-up chain of 40 addresses where each consecutive pair shares a
    # parcel, numbered so that the smallest address sits at the far end,
    # plus one address with no parcel and a parcel-less permit (NULL).
    n = 40
    addrs = [1000 - i for i in range(n)]
    permits = [(i, f"A{i}", addrs[i], f"P{i}") for i in range(n - 1)] + [
        (100 + i, f"B{i}", addrs[i + 1], f"P{i}") for i in range(n - 1)
    ] + [(500, "C0", 7, None)]
    schema = "apbldgkey long, apno string, addrkey long, prclid string"
    bldgappl = spark.createDataFrame(permits, schema)
    caseinfo = spark.createDataFrame([(1, 5000)], "apcasekey long, addrkey long")
    got = {r.addrkey: (r.group_addrkey, r.group_addresses, r.group_parcels) for r in linked_property_groups(caseinfo, bldgappl).collect()}
    assert got[7] == (7, 1, 0)
    assert got[5000] == (5000, 1, 0)
    for a in addrs:
        assert got[a] == (min(addrs), n, n - 1)


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_linked_property_groups_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(A.linked_property_groups(spark, d), duck(d, reference_sql("linked_property_groups")))
