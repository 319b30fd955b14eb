"""Hand-computed cases for the rules that are easy to get subtly wrong:
clamped versus raw lags, denominators that include uninspected cases,
fan-out over failed codes, working-day edge cases, milestone branches and
label, lookup and cut-off rules. All rows are made up for the test."""

import datetime as dt
import os

import pytest

from civicflow.functions import dates as D
from civicflow.plans import enforcement as E
from civicflow.plans import permits as P
from civicflow.plans import productivity as PR
from civicflow.sources.tables import SCHEMAS, schema_of

AS_OF = dt.datetime(2024, 11, 2, 12, 0, 0)
T = dt.datetime


def write(spark, folder, name, rows):
    """Write dict rows as table ``name``; missing columns are NULL."""
    fields = schema_of(name).fieldNames()
    tuples = [tuple(r.get(f) for f in fields) for r in rows]
    spark.createDataFrame(tuples, SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def case(key, **kw):
    base = dict(apcasekey=key, apno=f"CE24-{key}", apdesc="Code Enforcement", addrkey=key,
                adddttm=T(2024, 1, 10, 15, 0), casedttm=T(2024, 1, 8), centlat=28.5, centlon=-81.4)
    base.update(kw)
    return base


@pytest.fixture(scope="module")
def inspections(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("inspections"))
    write(spark, d, "caseinfo", [case(1), case(2), case(3), case(4)])
    write(spark, d, "caseinsp", [
        dict(apcasekey=1, compdttm=T(2024, 1, 14, 9)), dict(apcasekey=1, compdttm=T(2024, 1, 20, 9)),
        dict(apcasekey=2, compdttm=T(2024, 1, 8, 9)), dict(apcasekey=4, compdttm=T(2024, 12, 1, 9)),
    ])
    hearing = "Code Enforcement Board Hearing"
    write(spark, d, "casehearing", [
        dict(casekey=1, name=hearing, result="Fined"), dict(casekey=1, name=hearing, result="Fined"),
        dict(casekey=2, name=hearing, result="ICBH"), dict(casekey=3, name=hearing, result=None),
    ])
    write(spark, d, "casefailed", [
        dict(casekey=1, failedcode="V1", codesection="30.1"), dict(casekey=1, failedcode="V1", codesection="30.1"),
        dict(casekey=1, failedcode="V2", codesection="30.2"), dict(casekey=2, failedcode="V1", codesection="30.1"),
    ])
    return d


def test_monthly_inspection_measures(spark, inspections):
    (r,) = E.case_inspection_monthly(spark, inspections, as_of=AS_OF).collect()
    assert (r.num_cases, r.num_inspected, r.days_to_insp, r.case_hearing_count) == (4, 2, 1.0, 1)


def test_violation_inspection_measures(spark, inspections):
    got = {r.code_viol_grp: r for r in E.violation_inspection_monthly(spark, inspections, as_of=AS_OF).collect()}
    g30, other = got["30"], got["OTHER"]
    assert (g30.num_cases, g30.num_inspected, g30.days_to_insp, g30.case_hearing_count) == (3, 3, 2.0, 2)
    assert (other.num_cases, other.num_inspected, other.days_to_insp, other.case_hearing_count) == (2, 0, None, 0)


def test_violation_distinct_cases(spark, inspections):
    got = {r.code_viol_grp: r.num_cases for r in E.violation_cases_monthly(spark, inspections).collect()}
    assert got == {"30": 2, "OTHER": 2}


WORKING_DAYS = [  # January 2024: start, end, legacy formula, true weekdays
    (1, 1, 1, 1), (1, 5, 5, 5), (5, 8, 2, 2), (5, 6, 1, 1), (5, 7, 0, 1), (6, 6, -1, 0),
    (6, 7, -2, 0), (6, 8, 0, 1), (7, 7, 0, 0), (7, 8, 2, 1), (8, 5, 0, None),
]


def test_working_day_edge_cases(spark):
    rows = [(dt.date(2024, 1, a), dt.date(2024, 1, b)) for a, b, _, _ in WORKING_DAYS] + [(None, dt.date(2024, 1, 5))]
    got = spark.createDataFrame(rows, "a date, b date").select(
        D.legacy_working_days("a", "b").alias("legacy"), D.business_days("a", "b").alias("exact")
    ).collect()
    expected = [(legacy, exact) for _, _, legacy, exact in WORKING_DAYS] + [(None, None)]
    assert [(r.legacy, r.exact) for r in got] == expected


MILESTONES = [  # (Under Review days, Contractor License times, expected (start, end) days of March 2024)
    ([1, 4], [5, 12, 20], (1, 12)),
    ([1], [18, 20], (1, 18)),
    ([1], [(15, 12, 0), 20], (1, 15)),
    ([1], [5, (15, 12, 0)], (1, 5)),
    ([1], [5, (15, 11, 59)], (1, 15)),
    ([11], [5], (11, 5)),
    ([1], [], None),
    ([], [5], None),
]


def _march(v):
    return T(2024, 3, v, 9, 0) if isinstance(v, int) else T(2024, 3, v[0], v[1], v[2])


def test_milestone_branches(spark, tmp_path):
    d = str(tmp_path)
    permits, log = [], []
    for i, (starts, ends, _) in enumerate(MILESTONES):
        key = 100 + i
        permits.append(dict(apbldgkey=key, apno=f"BLD{i}", addrkey=1, apdttm=T(2024, 2, 1),
                            issdttm=T(2024, 3, 15, 12, 0), appl_milestone="Issued"))
        log += [dict(apbldgkey=key, code="Under Review", statusdttm=_march(s)) for s in starts]
        log += [dict(apbldgkey=key, code="contractor license ", statusdttm=_march(e)) for e in ends]
    permits.append(dict(apbldgkey=999, apno="BLDX", addrkey=1, apdttm=T(2024, 2, 1), appl_milestone="Open"))
    log += [dict(apbldgkey=999, code="Under Review", statusdttm=_march(1)),
            dict(apbldgkey=999, code="Contractor License", statusdttm=_march(5))]
    write(spark, d, "bldgappl", permits)
    write(spark, d, "bldgstatuslog", log)
    got = {r.apno: (r.rev_start.day, r.rev_end.day) for r in P.milestone_interval(spark, d).collect()}
    expected = {f"BLD{i}": exp for i, (_, _, exp) in enumerate(MILESTONES) if exp is not None}
    assert got == expected


def test_labels_lookups_and_cutoffs(spark, tmp_path):
    d = str(tmp_path)
    write(spark, d, "caseinfo", [
        case(1, src=None), case(2, src=" "), case(3, src=""), case(4, src=None), case(5, src="Web"),
    ])
    write(spark, d, "caselog", [
        dict(apcasekey=1, logtype="ActionReq", comments="Type Of Request: Citizen"),
        dict(apcasekey=2, logtype="ACTIONREQ ", comments="Type Of Complaint: Citizen"),  # keyword cut off
        dict(apcasekey=3, logtype="actionreq", comments="Type Of citizen/staff"),
        dict(apcasekey=4, logtype="ActionReq", comments="Called by staff"),
        dict(apcasekey=5, logtype="ActionReq", comments="Type Of Request: Staff"),
        dict(apcasekey=5, logtype="ActionReq", comments="Type Of Request: Staff"),
    ])
    labels = {r.apcasekey: (r.label, r.source_kind) for r in E.case_source_labels(spark, d).collect()}
    assert labels == {
        1: ("Citizen", "inferred"), 2: ("", "unknown"), 3: ("Staff", "inferred"), 4: ("", "unknown"),
        5: ("Web", "recorded"),
    }
    mix = {r.src: r.num_cases for r in E.case_source_mix(spark, d).collect()}
    assert mix == {"Citizen": 1, "": 2, "Staff": 1, "Web": 2}  # Web has two hints, so counts twice


def test_code_sections_flags_and_licence_types(spark):
    from civicflow.functions import text as TX
    from civicflow.operators import permits as OP

    sections = spark.createDataFrame([("30.1.2",), ("60",), (".5",), ("",), (None,)], "s string")
    assert [r.g for r in sections.select(TX.section_group("s").alias("g")).collect()] == ["30", "60", "", "", "OTHER"]
    flags = spark.createDataFrame([("N", "Y"), (None, "Y"), ("", "Y"), (None, None)], "i string, p string")
    assert [r.f for r in flags.select(OP.flag("i", "p").alias("f")).collect()] == ["N", "Y", "", "N"]
    lic = spark.createDataFrame([("EC123",), ("AB12C",), ("ABC",), ("123",), (None,)], "l string")
    assert [r.t for r in lic.select(TX.text_before_digit("l").alias("t")).collect()] == ["EC", "AB", "ABC", "", None]


def test_review_cutoff_names_and_lookups(spark, tmp_path):
    d = str(tmp_path)
    write(spark, d, "staff", [
        dict(empid="ACTIVE1", fullname="Ana Example"), dict(empid="GONE1", fullname="Old Example", expdate=T(2020, 1, 1)),
    ])
    permits = [
        dict(apbldgkey=1, apno="DEM1", apname="Teardown", worktype="Build", bldgapplstatus="Open",
             appl_milestone="Under Review", addrkey=1, apdttm=T(2019, 1, 1), planrevtypecd="R1"),
        dict(apbldgkey=2, apno="BLD2", apname="TEST job", bldgapplstatus="Open", appl_milestone="Intake",
             addrkey=1, apdttm=T(2019, 1, 1)),
        dict(apbldgkey=3, apno="BLD3", apname="Contest Hall", bldgapplstatus="Open", appl_milestone="Intake",
             addrkey=1, apdttm=T(2019, 1, 1)),
        dict(apbldgkey=4, apno="BLD4", apname=None, bldgapplstatus="Open", appl_milestone="Intake",
             addrkey=1, apdttm=T(2019, 1, 1)),
    ]
    write(spark, d, "bldgappl", permits)
    cutoff = T(2019, 11, 2, 12, 0, 0)
    reviews = []
    for key in (1, 2, 3, 4):
        for assignee, due in [("active1 ", cutoff), ("ACTIVE1", cutoff + dt.timedelta(seconds=1)),
                              ("GONE1", T(2030, 1, 1)), ("NOBODY", T(2030, 1, 1))]:
            reviews.append(dict(apbldgkey=key, apbldgreviewtypekey=1, dept="BLDG", descript="Plans",
                                assignto=assignee, relevantreview="y", suspdt=due))
    write(spark, d, "bldgreview", reviews)
    rows = P.open_permit_reviews(spark, d, as_of=AS_OF).collect()
    assert {r.apno for r in rows} == {"DEM1"}  # TEST job, Contest Hall and the unnamed permit dropped
    assert sorted(r.fullname for r in rows) == ["", "", "Ana Example"]  # at cut-off dropped; expired, unknown -> ''
    assert {(r.worktype, r.review_type) for r in rows} == {("Demolition", "RESIDENTIAL 1/2")}


def test_snapshot_duplicates_and_calendar_cutoff(spark, tmp_path):
    d = str(tmp_path)
    write(spark, d, "staff", [dict(empid="GONE1", fullname="Old Example", expdate=T(2020, 1, 1))])
    write(spark, d, "bldgappl", [dict(apbldgkey=1, apno="BLD1", addrkey=1, apdttm=T(2022, 5, 1), appl_milestone="Issued")])
    cond = dict(apbldgkey=1, condtype="RecvdNOC", aprvby="gone1", aprved="N")
    write(spark, d, "bldgcond", [
        dict(cond, aprvdttm=T(2022, 12, 31, 23, 59, 59)),
        dict(cond, aprvdttm=T(2023, 1, 1)), dict(cond, aprvdttm=T(2023, 1, 1)),  # duplicated condition
        dict(cond, aprvdttm=None),
        dict(cond, condtype="Soil Report", aprvdttm=T(2023, 5, 1)),
    ])
    link = dict(apkey=7, licenseno="EC123", attchmtkey=70, attchmtid=700, addby="NOBODY", adddttm=T(2023, 1, 1))
    write(spark, d, "tlattach", [link, link, dict(link, attchmtid=None)])  # duplicated link kept twice
    noc = PR.noc_approvals(spark, d, as_of=AS_OF, target=str(tmp_path / "noc")).collect()
    assert [(r.aprvby, r.aprved, r.aprvdttm) for r in noc] == [("Old Example", "N", T(2023, 1, 1))]
    tl = PR.license_completions(spark, d, as_of=AS_OF, target=str(tmp_path / "tl")).collect()
    assert [(r.license_type, r.fullname) for r in tl] == [("EC", None), ("EC", None)]
