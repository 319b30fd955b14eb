"""Cases per grid cell, block group and note writer, on small tables made up
for the tests."""

import datetime as dt
import json
import math

from civicflow.plans import analytics
from tests.test_models import write_tables

OPENED = dt.datetime(2023, 11, 6, 9)


def case(key, lat, lon, address=5):
    return (key, f"CE-{key}", 1, "Noise", address, OPENED, OPENED, "Staff", lat, lon, "Single Family")


def hotspots(spark, folder, places):
    write_tables(spark, folder, {"caseinfo": [case(k, *p) for k, p in enumerate(places)]})
    return {(r.cell_y, r.cell_x): r for r in analytics.case_hotspots(spark, folder).collect()}


def test_crowded_cell_is_a_hotspot(spark, tmp_path):
    alone = [(10.001 + k, 20.001) for k in range(20)]
    cells = hotspots(spark, str(tmp_path), [(-0.001, 0.001)] * 30 + alone + [(None, 1.0), (math.nan, 1.0), (1.0, 181.0)])
    assert len(cells) == 21
    assert [k for k, r in cells.items() if r.hotspot] == [(-1, 0)]
    n, m = 21, 50 / 21
    s = math.sqrt((900 + 20) / n - m * m)
    assert math.isclose(cells[-1, 0].z_score, (30 - m) / s, rel_tol=1e-9)


def test_scores_without_spread_are_null(spark, tmp_path):
    for name, places in {"one": [(1.0, 1.0)], "equal": [(1.0, 1.0), (5.0, 5.0), (9.0, 9.0)], "none": [(None, None)]}.items():
        cells = hotspots(spark, str(tmp_path / name), places)
        assert all(r.z_score is None and r.hotspot is False for r in cells.values())


def test_note_stamps(spark, tmp_path):
    notes = [
        (1, "Note", "03/09/2021 14:05 ABC2: first"), (1, "Note", "03/10/2021 00:00 abc2:again"), (2, None, "03/31/2021 23:59 Abc2:"),
        (3, "Note", " 03/09/2021 14:05 ABC2: led by a space"), (3, "Note", "02/29/2021 14:05 ABC2: no such day"),
        (3, "Note", "03/09/2021 24:00 ABC2: no such time"), (3, "Note", "03/09/0000 14:05 ABC2: no such year"), (3, "Note", None),
    ]
    write_tables(spark, str(tmp_path), {"caselog": notes, "staff": []})
    rows = analytics.log_notes_by_staff_month(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [("ABC2", None, 2021, 3, 3, 2)]


def test_case_rate_uses_accepted_responses_only(spark, tmp_path):
    """The later response lacks columns that the census ingest requires."""
    header = ["NAME", "GEO_ID", "B01001_001E", "B01001_002E", "B01001_026E", "state", "county", "tract", "block group"]
    whole = [header, ["Block Group 1", "G1", "100", "50", "50", "12", "095", "1", "1"]]
    part = [["GEO_ID", "B01001_001E"], ["G1", "999"]]
    permit = [None] * 16
    permit[0], permit[1], permit[6], permit[7] = 1, "BLD-1", 5, "P1"
    write_tables(spark, str(tmp_path), {
        "caseinfo": [case(1, None, None)], "bldgappl": [tuple(permit)], "parcelroll": [("P1", None, *[None] * 5, "G1")],
        "census_payloads": [("a", 200, json.dumps(whole)), ("b", 200, json.dumps(part))],
    })
    rows = analytics.case_rate_by_block_group(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [(2024, "G1", 1, 100, 10.0)]
