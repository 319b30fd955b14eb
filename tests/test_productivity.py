"""Staff-productivity snapshots and summaries."""

import glob
import os

import pandas as pd
import pytest

from civicflow.plans import productivity as P
from civicflow.plans import reference_sql
from tests.compare import assert_same_rows, duck, rows_of
from tests.conftest import AS_OF

SUMMARIES = {
    "noc_approvals_by_staff_month": P.noc_approvals_by_staff_month,
    "license_completions_by_tech_month": P.license_completions_by_tech_month,
    "approvals_by_weekday_hour": P.approvals_by_weekday_hour,
}


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("name", sorted(SUMMARIES))
def test_summaries(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same_rows(SUMMARIES[name](spark, d, as_of=AS_OF), duck(d, reference_sql(name, AS_OF)))


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("name", ["license_type_catalog", "unresolved_staff_ids", "staff_id_suggestions"])
def test_catalogs(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same_rows(getattr(P, name)(spark, d), duck(d, reference_sql(name)))


def _stored_in_file_order(folder: str) -> pd.DataFrame:
    parts = sorted(glob.glob(os.path.join(folder, "part-*.parquet")))
    return pd.concat([pd.read_parquet(p) for p in parts], ignore_index=True)


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_refresh_writes_both_snapshots_and_is_idempotent(spark, request, which, scratch_dir):
    d = request.getfixturevalue(which)
    root = os.path.join(scratch_dir, f"productivity_{which}")
    assert not os.path.exists(root)  # first run: nothing to replace
    first = {r.table_name: r.row_count for r in P.refresh_productivity(spark, d, as_of=AS_OF, target=root).collect()}
    noc = spark.read.parquet(os.path.join(root, "noc_aprvls"))
    tl = spark.read.parquet(os.path.join(root, "tl_completions"))
    assert_same_rows(noc, duck(d, reference_sql("noc_approvals", AS_OF)))
    assert_same_rows(tl, duck(d, reference_sql("license_completions", AS_OF)))
    assert first == {"noc_aprvls": noc.count(), "tl_completions": tl.count()}
    before = rows_of(noc.toPandas()), rows_of(tl.toPandas())
    again = {r.table_name: r.row_count for r in P.refresh_productivity(spark, d, as_of=AS_OF, target=root).collect()}
    assert again == first
    after = (
        rows_of(spark.read.parquet(os.path.join(root, "noc_aprvls")).toPandas()),
        rows_of(spark.read.parquet(os.path.join(root, "tl_completions")).toPandas()),
    )
    assert before == after

    stored = _stored_in_file_order(os.path.join(root, "noc_aprvls"))
    keys = list(zip(stored["aprved"].fillna(""), -stored["aprvdttm"].astype("int64")))
    nulls_first = stored["aprved"].isna().cummin()
    assert list(nulls_first) == list(stored["aprved"].isna())
    non_null = [k for k, isnull in zip(keys, stored["aprved"].isna()) if not isnull]
    assert non_null == sorted(non_null)


def test_license_completions_written_latest_first(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "tl_order")
    P.license_completions(spark, small_dir, as_of=AS_OF, target=target)
    stored = _stored_in_file_order(target)
    dates = list(stored["date"])
    assert dates == sorted(dates, reverse=True)


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_refresh_counts_match_sql(spark, request, which, scratch_dir):
    import os

    d = request.getfixturevalue(which)
    out = P.refresh_productivity(spark, d, as_of=AS_OF, target=os.path.join(scratch_dir, f"refresh_sql_{which}"))
    assert_same_rows(out, duck(d, reference_sql("refresh_productivity", AS_OF)))
