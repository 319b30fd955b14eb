"""Streaming jobs: input arrives as files in two stages with a restart in
between; the final tables must equal the batch answer over the whole table,
with nothing lost or counted twice."""

import datetime as dt
import os
import shutil

import pandas as pd
import pytest

from civicflow.plans import reference_sql
from civicflow.streaming import jobs as J
from tests.compare import assert_same_frames, assert_same_rows, duck
from tests.conftest import AS_OF

JOBS = {
    "stream_case_intake_monthly": ("caseinfo", J.stream_case_intake_monthly, "adddttm"),
    "stream_action_request_sources": ("caselog", J.stream_action_request_sources, None),
    "stream_open_review_backlog": ("bldgreview", J.stream_open_review_backlog, None),
    "stream_permit_current_status": ("bldgstatuslog", J.stream_permit_current_status, "statusdttm"),
}


def _split(table_file: str, out_dir: str, parts: int, newest_first_col: str | None):
    """Split a table into files; when a time column is given, the newest rows
    go into the first files so that old rows arrive late."""
    pdf = pd.read_parquet(table_file)
    if newest_first_col:
        pdf = pdf.sort_values(newest_first_col, ascending=False, na_position="first", kind="stable")
    else:
        pdf = pdf.sample(frac=1.0, random_state=7)
    os.makedirs(out_dir)
    size = -(-len(pdf) // parts)
    files = []
    for i in range(parts):
        f = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pdf.iloc[i * size : (i + 1) * size].to_parquet(f, index=False, coerce_timestamps="us")
        files.append(f)
    return files


def test_compaction_keeps_the_same_table(spark, small_dir, tmp_path):
    d = small_dir
    staged = _split(os.path.join(d, "bldgstatuslog.parquet"), str(tmp_path / "all"), 6, "statusdttm")
    source = tmp_path / "arriving"
    source.mkdir()
    cp, target = str(tmp_path / "cp"), str(tmp_path / "table")
    expected = duck(d, reference_sql("stream_permit_current_status"))
    for i, f in enumerate(staged):
        shutil.copy(f, source)
        # fold the change sets into a new base every two batches
        got = J.stream_permit_current_status(
            spark, d, checkpoint=cp, target=target, max_files_per_trigger=1, source=str(source), compact_every=2
        )
    assert os.path.isdir(os.path.join(target, "base"))
    assert_same_rows(got, expected)
    assert J.compact_current_status(spark, target) is not None
    assert_same_rows(J.current_status_table(spark, target), expected)


def test_unfinished_base_is_ignored(spark, small_dir, tmp_path):
    target = str(tmp_path / "table")
    J.stream_permit_current_status(spark, small_dir, checkpoint=str(tmp_path / "cp"), target=target, compact_every=1)
    expected = duck(small_dir, reference_sql("stream_permit_current_status"))
    assert_same_rows(J.current_status_table(spark, target), expected)
    # A newer base whose write never finished (no completion marker), made up
    # for the test with a single wrong row.
    bogus = spark.createDataFrame([(1, "Bogus", None)], J.CURRENT_STATUS_SCHEMA)
    bogus.write.parquet(os.path.join(target, "base", "upto=999"))
    assert_same_rows(J.current_status_table(spark, target), expected)


def test_overdue_inspections_after_a_restart(spark, small_dir, tmp_path):
    """Inspections arrive before and after their cases, and take cases off the
    list that were on it."""
    expected = duck(small_dir, reference_sql("stream_overdue_inspections", AS_OF))
    places = {}
    for table, order in (("caseinfo", "adddttm"), ("caseinsp", "compdttm")):
        places[table] = (_split(os.path.join(small_dir, f"{table}.parquet"), str(tmp_path / table), 4, order), tmp_path / f"{table}-in")
        places[table][1].mkdir()
    options = dict(
        as_of=AS_OF, checkpoint=str(tmp_path / "cp"), target=str(tmp_path / "table"), max_files_per_trigger=1, compact_every=3,
        cases_source=str(places["caseinfo"][1]), inspections_source=str(places["caseinsp"][1]),
    )
    sizes = []
    for case_files, inspection_files in ((slice(0, 3), slice(0, 1)), (slice(3, 4), slice(1, 4)), (slice(0, 0), slice(0, 0))):
        for (files, folder), part in zip(places.values(), (case_files, inspection_files)):
            for f in files[part]:
                shutil.copy(f, folder)
        got = J.stream_overdue_inspections(spark, small_dir, **options).toPandas()
        sizes.append(len(got))
    assert_same_frames(got, expected)
    assert sizes[0] != sizes[1] == sizes[2]
    later = AS_OF + dt.timedelta(days=100)
    assert_same_rows(J.overdue_inspections(spark, options["target"], later), duck(small_dir, reference_sql("stream_overdue_inspections", later)))
