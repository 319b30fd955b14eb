"""Enforcement reports against their independent SQL statements, on the
scaled tables and on the small table copy with NULLs and repeated rows."""

import pytest

from civicflow.plans import enforcement as P
from civicflow.plans import reference_sql
from tests.compare import assert_same_rows, duck

WITH_AS_OF = {
    "case_inspection_monthly": P.case_inspection_monthly,
    "violation_inspection_monthly": P.violation_inspection_monthly,
    "first_inspection": P.first_inspection,
    "case_inspection_lag": P.case_inspection_lag,
}
NO_AS_OF = {
    "violation_cases_monthly": P.violation_cases_monthly,
    "failed_code_ranking": P.failed_code_ranking,
    "residential_violations": P.residential_violations,
    "residential_cases": P.residential_cases,
    "hearing_cases": P.hearing_cases,
    "case_violation_groups": P.case_violation_groups,
    "fiscal_period_cases": P.fiscal_period_cases,
    "log_source_hints": P.log_source_hints,
    "case_source_labels": P.case_source_labels,
    "hearing_outcomes": P.hearing_outcomes,
}


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("name", sorted(NO_AS_OF))
def test_without_as_of(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same_rows(NO_AS_OF[name](spark, d), duck(d, reference_sql(name)))
