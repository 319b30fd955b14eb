"""Physical-plan guards: the reports stay inside the JVM (no Python UDFs),
never form Cartesian products or nested-loop joins, push their filters to
the scans and read the status log once for milestone intervals."""

import contextlib
import io

import pytest

from civicflow.plans import analytics, census, enforcement, models, permits, productivity
from tests.conftest import AS_OF

LAZY_JOBS = {
    **{n: getattr(enforcement, n) for n in [
        "case_inspection_monthly", "case_source_mix", "violation_inspection_monthly", "violation_cases_monthly",
        "failed_code_ranking", "residential_violations", "first_inspection", "case_inspection_lag", "hearing_cases",
        "log_source_hints", "case_source_labels", "case_violation_groups", "fiscal_period_cases", "residential_cases", "hearing_outcomes",
    ]},
    **{n: getattr(permits, n) for n in [
        "open_permit_reviews", "review_turnaround", "milestone_interval", "review_turnaround_exact",
        "permit_classify", "permit_flag_precedence", "address_parcel", "permit_issuance_monthly",
        "permit_status_dwell", "review_backlog_by_dept", "reviewer_workload", "review_on_time_rate", "staff_directory", "review_cycles",
    ]},
    **{n: getattr(productivity, n) for n in [
        "noc_approvals_by_staff_month", "license_completions_by_tech_month", "approvals_by_weekday_hour",
        "license_type_catalog", "unresolved_staff_ids", "staff_id_suggestions",
    ]},
    **{n: getattr(census, n) for n in [
        "census_block_groups", "census_payload_rejects", "census_header_catalog", "census_county_population",
    ]},
    **{n: getattr(analytics, n) for n in [
        "duplicate_row_audit", "chronic_addresses", "daily_case_intake_rolling", "uninspected_case_backlog",
        "inspections_completed_monthly", "inspection_followup_gaps", "hearing_rate_by_violation_group", "case_log_keyword_search",
        "cases_at_permitted_addresses", "approx_distinct_addresses", "approx_distinct_cases_monthly",
        "approx_top_failed_codes", "inspection_lag_quantiles", "issuance_turnaround_quantiles",
    ]},
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_or_pairwise_operators(spark, small_dir, name):
    job = LAZY_JOBS[name]
    try:
        df = job(spark, small_dir, as_of=AS_OF)
    except TypeError:
        df = job(spark, small_dir)
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def test_models_score_without_python_udfs(spark, small_dir):
    plan = _plan(models.case_source_classifier(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan


@pytest.mark.parametrize("job, permit_scans", [("milestone_interval", 1), ("review_turnaround", 2), ("review_turnaround_exact", 2)])
def test_status_log_is_read_once(spark, small_dir, job, permit_scans):
    """Jobs that keep permits without an interval add them from a second scan
    of the permits, which lets a permit with very many entries be split."""
    plan = _plan(getattr(permits, job)(spark, small_dir))
    for table, expected in (("bldgstatuslog", 1), ("bldgappl", permit_scans)):
        scans = [line for line in plan.splitlines() if line.startswith("Location:") and f"/{table}." in line]
        assert len(scans) == expected, (table, scans)


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = enforcement.case_inspection_monthly(spark, small_dir, as_of=AS_OF)
    plan = _plan(df)
    assert "GreaterThanOrEqual(adddttm,2019-10-01T00:00)" in plan
    assert "ReadSchema: struct<apcasekey:bigint,apdesc:string,adddttm:timestamp_ntz,centlat:double,centlon:double>" in plan
