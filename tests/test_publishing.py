"""Reports published together, and the history of a replaced table."""

import datetime as dt

import pytest

from civicflow.plans import history
from civicflow.plans.productivity import noc_approvals
from tests.compare import assert_same_rows
from tests.conftest import AS_OF


def test_history_rebuilds_every_snapshot(spark, tmp_path):
    target = str(tmp_path / "history")
    days = [dt.date(2024, 1, k) for k in (1, 2, 5, 9)]
    snapshots = [[("a", None), ("b", 1), ("b", 1)], [("b", 1)], [], [("a", None), ("b", 1), ("b", 2)]]
    frames = [spark.createDataFrame(rows, "name string, n int") for rows in snapshots]
    for day, rows in zip(days, frames):
        history.add_snapshot(spark, rows, day, target)
    history.add_snapshot(spark, frames[1], days[1], target)  # again
    periods = {tuple(r) for r in history.validity_periods(spark, target).collect()}
    assert periods == {
        ("a", None, days[0], days[1]), ("b", 1, days[0], days[2]), ("a", None, days[3], None), ("b", 1, days[3], None), ("b", 2, days[3], None)
    }
    for day, rows in zip(days, snapshots):
        assert {tuple(r) for r in history.snapshot_at(spark, target, day).collect()} == set(rows)
    assert history.snapshot_at(spark, target, dt.date(2024, 1, 4)).count() == 1


def test_recorded_approvals(spark, small_dir, tmp_path):
    target = str(tmp_path / "history")
    for as_of in (AS_OF, AS_OF + dt.timedelta(days=365)):
        history.record_noc_approvals(spark, small_dir, as_of, target)
        expected = noc_approvals(spark, small_dir, as_of, str(tmp_path / "now")).select(*history.APPROVAL_COLUMNS).distinct()
        assert_same_rows(history.snapshot_at(spark, target, as_of.date()), expected.toPandas())
