"""Rows that reports must not miscount, on small tables made up for the tests."""

import datetime as dt

from civicflow.plans import enforcement, models, permits
from civicflow.session import path_tag
from civicflow.sources import census
from tests.test_models import write_tables

OPENED = dt.datetime(2023, 11, 6, 9)


def case(key, apno, kind="Noise", src="Staff", land_use="Single Family"):
    return (key, apno, 1, kind, 5, OPENED, OPENED, src, 28.5, -81.4, land_use)


def test_case_number_under_two_spellings_counts_once(spark, tmp_path):
    write_tables(spark, str(tmp_path), {
        "caseinfo": [case(1, "CE-1", "Noise"), case(2, "CE-1", "NOISE"), case(3, "CE-2", "Noise ")],
        "casefailed": [(1, "30", "30.1", None), (2, "30", "30.1", None), (3, "30", "30.1", None)],
    })
    assert [r.num_cases for r in enforcement.violation_cases_monthly(spark, str(tmp_path)).collect()] == [2]
    assert [tuple(r) for r in enforcement.failed_code_ranking(spark, str(tmp_path)).collect()] == [("NOISE", "30", 2)]


def test_residential_cases_are_staged_once(spark, tmp_path):
    write_tables(spark, str(tmp_path), {
        "caseinfo": [case(1, "CE-1")], "casefailed": [(1, "30", "30.1", "tall grass")],
    })
    report = enforcement.residential_violations(spark, str(tmp_path))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "caseinfo.parquet" not in plan
    assert spark.table("residential_report_cases").count() == 1


def test_census_bodies_with_more_than_one_value(spark):
    good = ['[["h"],["x"]]', ' [["h"],[null]] ']
    bad = ['[["h"],["x"]] words', '[["h"]],[["x"]]', '[["h"],["x"]]]', '[["h"]],"u":1', "", None]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    parsed = [r.table is not None for r in census.parse_payloads(rows).select("table").collect()]
    assert parsed == [True] * len(good) + [False] * len(bad)


def test_parcel_ids_are_compared_without_case(spark, tmp_path):
    permit = (1, "BLD1", "PEXP house", "Build", "Issued", "Issued", 5, "12ab ", OPENED, OPENED, "Paper", "R1", None, None, None, None)
    write_tables(spark, str(tmp_path), {"bldgappl": [permit], "bldgstatuslog": [(1, "Under Review", OPENED)]})
    assert permits.review_turnaround(spark, str(tmp_path), parcel_ids=["12AB"]).count() == 1


def test_any_text_serves_as_a_recorded_source(spark, tmp_path):
    sources = ["Bucket", "a`b", "x.y"] + [f"Desk {k}" for k in range(300)]
    cases = [case(10 * k + i, f"CE-{k}-{i}", src=s) for k, s in enumerate(sources) for i in range(4)]
    notes = [(c[0], "Note", " ".join([f"word{c[0] // 10}"] * 5)) for c in cases]
    write_tables(spark, str(tmp_path), {"caseinfo": cases + [case(9_999_999, "CE-x", src=None)], "caselog": notes})
    rows = models.case_source_classifier(spark, str(tmp_path)).collect()
    assert len(rows) == len(cases) + 1
    assert {r.predicted_source for r in rows} <= set(sources)
    learned = [r for r in rows if r.split == "train"]
    assert sum(r.predicted_source == r.recorded_source for r in learned) > 0.95 * len(learned)


def test_words_of_one_character_count(spark, tmp_path):
    cases = [case(k, f"CE-{k}", src="Web" if k % 2 else "Staff") for k in range(200)]
    notes = [(k, "Note", "w" if k % 2 else "s") for k in range(200)]
    write_tables(spark, str(tmp_path), {"caseinfo": cases, "caselog": notes})
    rows = models.case_source_classifier(spark, str(tmp_path)).collect()
    assert all(r.predicted_source == r.recorded_source for r in rows)


def test_latest_closure_before_the_run_time_counts(spark, tmp_path):
    day = lambda n: OPENED + dt.timedelta(days=n)
    write_tables(spark, str(tmp_path), {
        "caseinfo": [case(1, "a"), case(2, "b", "NOISE"), case(3, "c"), case(4, "d", None)],
        "caseoutcome": [
            (1, day(3), "Duplicate", None), (1, day(10), "complied ", None), (1, day(10), None, None), (1, day(900), "Complied", None),
            (2, day(-4), "Board Order", None), (3, None, "Complied", None), (3, None, None, day(5)),
        ],
    })
    rows = {r.case_type: tuple(r)[2:] for r in enforcement.case_resolution_time(spark, str(tmp_path), as_of=day(100)).select(
        "fiscal_yr", "case_type", "num_cases", "closed_cases", "complied_cases", "avg_days", "median_days").collect()}
    assert rows == {"NOISE": (3, 2, 1, 5.0, 0), None: (1, 0, 0, None, None)}


def test_parcel_valuation_takes_each_maximum(spark, tmp_path):
    write_tables(spark, str(tmp_path), {"parcelroll": [
        ("1", "Farm", 5.0, 1.0, None, 2.0, 3.0, None), ("1", "FARM ", 4.0, 9.0, None, 1.0, None, None), ("1", None, 1.0, 1.0, 1.0, 1.0, 1.0, "g"),
    ]})
    rows = {r.land_use: tuple(r)[2:] for r in permits.parcel_valuation(spark, str(tmp_path)).collect()}
    assert rows == {"FARM ": (5.0, 9.0, None, 2.0, 3.0), None: (1.0,) * 5}


def test_a_uri_has_one_tag_from_everywhere(monkeypatch, tmp_path):
    tag = path_tag("s3a://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert path_tag("s3a://bucket/tables") == tag
