"""Bucketed table copies give the same results with fewer shuffles."""

import contextlib
import io

import pytest

from civicflow.plans import enforcement, permits
from civicflow.sources.layout import write_bucketed
from tests.compare import assert_same_rows
from tests.conftest import AS_OF


def _exchanges(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def bucketed(spark, small_dir):
    write_bucketed(spark, small_dir, "civicflow_bucketed_test", buckets=8)
    return "catalog:civicflow_bucketed_test"


@pytest.mark.parametrize(
    "job",
    [enforcement.case_inspection_monthly, enforcement.violation_inspection_monthly, enforcement.case_inspection_lag],
)
def test_bucketed_tables_same_rows_fewer_shuffles(spark, small_dir, bucketed, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = job(spark, small_dir, as_of=AS_OF)
        fast = job(spark, bucketed, as_of=AS_OF)
        assert_same_rows(fast, plain.toPandas())
        assert _exchanges(fast) < _exchanges(plain)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_permit_reports_read_catalog_tables(spark, small_dir, bucketed):
    assert_same_rows(permits.review_turnaround_exact(spark, bucketed), permits.review_turnaround_exact(spark, small_dir).toPandas())


def test_streams_read_catalog_tables(spark, small_dir, bucketed, tmp_path):
    from civicflow.plans import reference_sql
    from civicflow.streaming import jobs as J
    from tests.compare import duck

    got = J.stream_case_intake_monthly(spark, bucketed, checkpoint=str(tmp_path / "c"), target=str(tmp_path / "t"))
    assert_same_rows(got, duck(small_dir, reference_sql("stream_case_intake_monthly")))
