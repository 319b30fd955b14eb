"""Analyses of cases, reviews and permit states against their SQL statements,
and against brute force on small tables made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from civicflow.operators import sequences
from civicflow.operators.matching import match_nearest
from civicflow.operators.outbreaks import clusters
from civicflow.operators.sequences import running_total
from civicflow.plans import caseload, reference_sql, reviews
from tests.compare import assert_same_rows, duck
from tests.conftest import AS_OF
from tests.test_models import write_tables

START = dt.datetime(2023, 1, 1)
WITH_AS_OF = [caseload.hearing_waiting_time, caseload.property_profile]
JOBS = [
    caseload.repeat_violations, caseload.case_outbreaks, caseload.case_volume_subtotals, caseload.violation_combinations,
    reviews.reviewer_load_timeline, reviews.review_tracker_match, reviews.permit_process_paths, *WITH_AS_OF,
]


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_equal_their_statements(spark, request, which, job):
    d = request.getfixturevalue(which)
    timed = {"as_of": AS_OF} if job in WITH_AS_OF else {}
    assert_same_rows(job(spark, d, **timed), duck(d, reference_sql(job.__name__, AS_OF)))


def test_repeats_within_calendar_years(spark, tmp_path):
    opened = [dt.datetime(2019, 2, 28, 8), dt.datetime(2019, 2, 28, 7), dt.datetime(2024, 2, 29, 8), dt.datetime(2024, 2, 29, 8)]
    cases = [(k, f"CE-{k}", 1, "Noise", 5, t, t, None, None, None, None) for k, t in enumerate(opened)]
    write_tables(spark, str(tmp_path), {"caseinfo": cases, "casefailed": [(k, "7", None, c) for k in range(4) for c in "ab"]})
    got = {r.apcasekey: (r.prior_cases, r.last_prior_apcasekey, r.days_since) for r in caseload.repeat_violations(spark, str(tmp_path)).collect()}
    assert got == {0: (1, 1, 0), 2: (1, 0, 1827), 3: (1, 0, 1827)}


@pytest.mark.parametrize("busy_rows", [1, 10_000])
def test_repeats_without_address_and_of_cases_listed_twice(spark, tmp_path, monkeypatch, busy_rows):
    monkeypatch.setattr(sequences, "BUSY_ROWS", busy_rows)
    opened = {1: (None, 2020), 2: (None, 2021), 3: (5, 2020), 4: (5, 2021), 5: (6, 2020)}
    cases = [
        (k, f"CE-{k}", 1, "Noise", address, dt.datetime(year, 3, 1), None, None, None, None, None)
        for k, (address, year) in opened.items() for _ in range(2 if k in (3, 4) else 1)
    ]
    write_tables(spark, str(tmp_path), {"caseinfo": cases, "casefailed": [(k, "7", None, None) for k in opened]})
    repeats = caseload.repeat_violations(spark, str(tmp_path))
    # Both rows of case 4 count both rows of case 3.
    got = {r.apcasekey: (r.addrkey, r.prior_cases, r.last_prior_apcasekey) for r in repeats.collect()}
    assert got == {2: (None, 1, 1), 4: (5, 4, 3)}
    # Without busy addresses, findings are put in order once, without totals per day.
    plan = repeats._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Window [") == (2 if busy_rows == 1 else 1)


def test_cases_without_codes_have_no_combinations(spark, tmp_path):
    write_tables(spark, str(tmp_path), {"casefailed": [(1, None, None, None), (2, "a", None, None)]})
    assert caseload.violation_combinations(spark, str(tmp_path)).count() == 0


def closest_first(left, right):
    """Take every pair of a key from the closest to the farthest."""
    pairs = sorted(
        (abs((a[1] - b[1]).total_seconds()), a[2], b[1], b[2], a[3], b[3]) for a in left for b in right if a[0] == b[0]
    )
    taken, kept = set(), set()
    for *_, a, b in pairs:
        if not {("l", a), ("r", b)} & taken:
            taken |= {("l", a), ("r", b)}
            kept.add((a, b))
    return kept


def test_matching_takes_the_closest_pairs_first(spark):
    rng = random.Random(4)

    def rows(n):
        out = [(rng.choice("xyz"), START + dt.timedelta(hours=rng.randrange(200)), k, k) for k in range(n)]
        # A key with most of the rows, some at one time, and a chain in which each row prefers the next.
        out += [("hot", START + dt.timedelta(hours=rng.randrange(90)), n + k, n + k) for k in range(n)]
        return out

    left, right = rows(60), rows(80)
    steps = [START + dt.timedelta(seconds=sum(range(40, 40 - k, -1))) for k in range(12)]
    left += [("chain", t, 500 + k, 500 + k) for k, t in enumerate(steps[::2])]
    right += [("chain", t, 500 + k, 500 + k) for k, t in enumerate(steps[1::2])]
    schema = "key string, ts timestamp_ntz, rank long, id long"
    got = match_nearest(
        spark.createDataFrame(left + [(None, START, 1, 900), ("x", None, 1, 901)], schema),
        spark.createDataFrame(right + [(None, START, 1, 900)], schema),
    )
    assert {tuple(r) for r in got.collect()} == closest_first(left, right)
    assert match_nearest(spark.createDataFrame(left, schema).limit(0), spark.createDataFrame(right, schema)).count() == 0


def test_running_total_over_days_and_without_key(spark):
    rows = [(None, 0, 1), (None, 30, 2), ("a", 1, 1), ("a", 1, -1), ("a", 2, 1), ("a", 50, -1), (None, 30, -1)]
    steps = spark.createDataFrame([(k, START + dt.timedelta(hours=h), n) for k, h, n in rows], "who string, ts timestamp_ntz, n int")
    hours = lambda t: t and int((t - START).total_seconds() // 3600)
    got = {(r.who, hours(r.from_time)): (hours(r.to_time), r.total) for r in running_total(steps, "who", "ts", "n").collect()}
    assert got == {(None, 0): (30, 1), (None, 30): (None, 2), ("a", 2): (50, 1), ("a", 50): (None, 0)}


def test_clusters_across_the_date_line_and_at_a_pole(spark):
    day = lambda n: START + dt.timedelta(days=n)
    events = [
        (1, 10.0, 180.0, day(0)), (2, 10.0, -179.9996, day(6)), (3, 10.0, 179.9996, day(13)),
        (4, 90.0, 0.0, day(0)), (5, 89.9995, 120.0, day(7)), (6, 90.0, -90.0, day(7)),
        (7, 10.0, 180.0, day(21)), (8, None, 1.0, day(0)), (9, float("nan"), 1.0, day(0)), (10, 0.0, 181.0, day(0)),
    ]
    table = spark.createDataFrame(events, "id long, lat double, lon double, ts timestamp_ntz")
    got = {r.id: (r.cluster, r.size, r.first, r.last) for r in clusters(table, 100, 7, 2).collect()}
    assert got == {k: (1, 3, day(0), day(13)) for k in (1, 2, 3)} | {k: (4, 3, day(0), day(7)) for k in (4, 5, 6)}


def test_busy_place_forms_no_pairs(spark):
    """20,000 events at two neighbouring points, one every few minutes."""
    table = spark.range(20000).select(
        "id", (F.lit(28.5) + (F.col("id") % 2) * 0.0005).alias("lat"), F.lit(-81.3).alias("lon"),
        (F.lit("2023-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id") * 7)).alias("ts"),
    )
    rows = clusters(table, 100, 7, 3).groupBy("cluster", "size").count().collect()
    assert [tuple(r) for r in rows] == [(0, 20000, 20000)]
