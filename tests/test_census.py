"""Census payload validation, flattening, county totals and sinks.

The payloads below are made up for the test: small bodies that imitate the
census API's array-of-arrays responses, plus broken ones.
"""

import json
import os

import pytest

from civicflow.plans import census as C
from civicflow.sources import census as CS
from civicflow.sources import sinks

HEADER = ["NAME", "GEO_ID", "B01001_001E", "B01001_002E", "B01001_026E", "state", "county", "tract", "block group"]


def row(geo, total, male, female, county="095", tract="000100", bg="1"):
    return [f"Block Group {bg}; County {county}", geo, total, male, female, "12", county, tract, bg]


GOOD_A = [HEADER, row("G1", "100", "60", "40"), row("G2", "50", "-666666666", "20"), row("G3", None, "7", "x")]
# Same block groups fetched again later (greater payload id) with new values.
GOOD_B = [HEADER, row("G1", "110", "65", "45"), row("G4", "5", "2", "3", county="011")]
REORDERED = [
    ["county", "GEO_ID", "block group", "tract", "state", "B01001_026E", "B01001_002E", "B01001_001E", "NAME"],
    ["095", "G5", "2", "000200", "12", "9", "8", "17", "Block Group 2"],
]
EXTRA_COLUMN = [HEADER + ["B01001_003E"], row("G6", "30", "10", "20") + ["4"]]

PAYLOADS = [
    ("p01", 200, json.dumps(GOOD_A)),
    ("p01", 200, json.dumps(GOOD_A)),  # landed twice
    ("p02", 200, json.dumps(GOOD_B)),
    ("p03", 200, json.dumps(REORDERED)),
    ("p04", 200, json.dumps(EXTRA_COLUMN)),
    ("p05", 200, json.dumps([HEADER])),  # header only: accepted, no rows
    ("p06", 500, json.dumps(GOOD_A)),
    ("p07", None, json.dumps(GOOD_A)),
    ("p08", 200, "<html><body>Service Unavailable</body></html>"),
    ("p09", 200, json.dumps(GOOD_A)[:40]),  # truncated
    ("p10", 200, json.dumps([[h for h in HEADER if h != "tract"], ["a"] * 8])),
    ("p11", 200, json.dumps([HEADER, row("G7", "1", "1", "0") + ["extra"]])),
    ("p12", 200, json.dumps([HEADER, [1, 2, 3, 4, 5, 6, 7, 8, 9]])),
    ("p13", 200, json.dumps([])),
    ("p14", 429, "Too Many Requests"),
]


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame(PAYLOADS, "payload_id string, status_code int, body string")


def test_reject_reasons(payloads):
    got = {
        r.payload_id: r.reason
        for r in CS.validated(payloads).filter("reason IS NOT NULL").select("payload_id", "reason").collect()
    }
    assert got == {
        "p06": "status",
        "p07": "status",
        "p14": "status",
        "p08": "not_json",
        "p09": "not_json",
        "p12": "not_json",
        "p13": "not_json",
        "p10": "missing_column",
        "p11": "ragged_row",
    }


def test_rows_are_looked_up_by_header_name(payloads):
    rows = CS.accepted_rows(payloads).filter("GEO_ID = 'G5'").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.B01001_001E, r.B01001_002E, r.B01001_026E, r.county, r.block_group) == ("17", "8", "9", "095", "2")


def test_duplicate_landing_counts_once(payloads):
    geos = [r.GEO_ID for r in CS.accepted_rows(payloads).collect()]
    assert sorted(geos) == sorted(["G1", "G2", "G3", "G1", "G4", "G5", "G6"])


def _brute_force_county_totals():
    latest = {}
    seen = set()
    for pid, status, body in PAYLOADS:
        if (pid, body) in seen or status != 200 or pid in {"p09", "p10", "p11", "p12", "p13", "p08"}:
            continue
        seen.add((pid, body))
        table = json.loads(body)
        header = table[0]
        for values in table[1:]:
            rec = dict(zip(header, values))
            if rec["GEO_ID"] not in latest or pid > latest[rec["GEO_ID"]][0]:
                latest[rec["GEO_ID"]] = (pid, rec)
    out = {}
    for _pid, rec in latest.values():
        key = (rec["state"], rec["county"])
        acc = out.setdefault(key, [set(), 0, 0, 0, 0])
        acc[0].add(rec["GEO_ID"])
        for i, name in enumerate(["B01001_001E", "B01001_002E", "B01001_026E"], start=1):
            v = rec[name]
            if v is not None and v.isdigit():
                acc[i] += int(v)
            else:
                acc[4] += 1
    return {k: (len(a[0]), a[1], a[2], a[3], a[4]) for k, a in out.items()}


def test_county_population_matches_brute_force(spark, payloads, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    payloads.write.parquet(str(folder / "census_payloads.parquet"))
    got = {
        (r.state, r.county): (r.block_groups, r.total_pop, r.male_pop, r.female_pop, r.skipped_values)
        for r in C.census_county_population(spark, str(folder)).collect()
    }
    assert got == _brute_force_county_totals()


def test_header_catalog(spark, payloads):
    got = {r.column_name: (r.payloads, r.first_position) for r in CS.header_catalog(payloads).collect()}
    assert got["B01001_003E"] == (1, 9)
    # status 200 and a leading array of strings: p01-p05 and p10-p12
    assert got["county"] == (8, 0)  # position 0 in the reordered p03
    assert got["tract"] == (7, 3)  # p10 lacks it


def test_block_group_sinks_round_trip(spark, payloads, tmp_path):
    folder = tmp_path / "landed2"
    folder.mkdir()
    payloads.write.parquet(str(folder / "census_payloads.parquet"))
    csv_dir = str(tmp_path / "csv")
    url = "jdbc:derby:memory:civicflow_census;create=true"
    n = C.load_block_groups(spark, str(folder), csv_path=csv_dir, jdbc_url=url)
    expected = C.census_block_groups(spark, str(folder))
    assert n == expected.count() == 6  # G1 twice, G2, G3, G5, G6
    back = spark.read.option("header", True).csv(csv_dir)
    assert sorted(map(tuple, back.select("GEO_ID", "county").collect())) == sorted(
        map(tuple, expected.select("GEO_ID", "county").collect())
    )
    assert {r.county for r in back.collect()} == {"095"}  # leading zero kept
    table = spark.read.jdbc(url, "acs_block_groups")
    assert table.count() == 6
    # A second load with nothing accepted leaves the earlier output in place.
    empty = tmp_path / "empty"
    empty.mkdir()
    spark.createDataFrame([("x", 503, "down")], "payload_id string, status_code int, body string").write.parquet(
        str(empty / "census_payloads.parquet")
    )
    assert C.load_block_groups(spark, str(empty), csv_path=csv_dir, jdbc_url=url) == 0
    assert spark.read.option("header", True).csv(csv_dir).count() == 6
    assert spark.read.jdbc(url, "acs_block_groups").count() == 6


def test_csv_sink_keeps_quotes_and_spaces(spark, tmp_path):
    df = spark.createDataFrame([("a \"q\" ", ""), (" lead", None)], "s string, t string")
    out = str(tmp_path / "quoted")
    sinks.csv_sink(df, out)
    sinks.csv_sink(df, out)  # overwrite works on an existing folder
    back = spark.read.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(out)
    assert sorted(r.s for r in back.collect()) == sorted(["a \"q\" ", " lead"])
    assert os.path.isdir(out)


def test_export_reads_back_the_extract(spark, payloads, tmp_path):
    folder = tmp_path / "landed3"
    folder.mkdir()
    payloads.write.parquet(str(folder / "census_payloads.parquet"))
    out = str(tmp_path / "export")
    back = C.census_block_groups_export(spark, str(folder), csv_path=out)
    expected = C.census_block_groups(spark, str(folder))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_landed_rows_cover_all_counties(payloads, spark, tmp_path):
    folder = tmp_path / "landed4"
    folder.mkdir()
    payloads.write.parquet(str(folder / "census_payloads.parquet"))
    rows = C.census_landed_rows(spark, str(folder))
    assert {r.county for r in rows.collect()} == {"095", "011"}
    assert rows.count() == 7


@pytest.mark.parametrize("name", ["census_payload_rejects", "census_header_catalog", "census_county_population"])
def test_census_reports_match_sql(spark, payloads, tmp_path, name):
    from civicflow.plans import reference_sql
    from tests.compare import assert_same_rows, duck

    folder = tmp_path / "landed_sql"
    folder.mkdir()
    payloads.write.parquet(str(folder / "census_payloads.parquet"))
    assert_same_rows(getattr(C, name)(spark, str(folder)), duck(str(folder), reference_sql(name)))


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("name", ["census_payload_rejects", "census_header_catalog", "census_county_population"])
def test_census_reports_match_sql_on_tables(spark, request, which, name):
    from civicflow.plans import reference_sql
    from tests.compare import assert_same_rows, duck

    d = request.getfixturevalue(which)
    assert_same_rows(getattr(C, name)(spark, d), duck(d, reference_sql(name)))
