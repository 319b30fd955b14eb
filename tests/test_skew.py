"""A case holding a third of all log rows: results stay whole and the join
with the case table is split by adaptive execution instead of landing in
one task. The tables are made up for the test."""

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from civicflow.operators.permits import milestone_interval
from civicflow.plans import enforcement as E
from civicflow.plans import permits as P

SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_case_join_is_split_and_whole(spark, tmp_path):
    d = str(tmp_path)
    opened = F.lit(dt.datetime(2022, 1, 1)).cast("timestamp_ntz")
    cases = spark.range(0, 20000).select(
        F.col("id").alias("apcasekey"),
        F.concat(F.lit("CE-"), F.col("id").cast("string")).alias("apno"),
        opened.alias("adddttm"),
        opened.alias("casedttm"),
    )
    cases.write.parquet(os.path.join(d, "caseinfo.parquet"))
    hot = 7
    logs = spark.range(0, 300000).select(
        F.when(F.col("id") % 3 == 0, F.lit(hot)).otherwise(F.col("id") % 20000).alias("apcasekey"),
        F.lit("ActionReq").alias("logtype"),
        F.concat(F.lit("Type Of "), F.sha2(F.col("id").cast("string"), 256)).alias("comments"),
    )
    logs.repartition(8).write.parquet(os.path.join(d, "caselog.parquet"))
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        df = E.log_source_hints(spark, d)
        rows = df.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        plan = out.getvalue()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == 300000  # nothing dropped or capped
    expected_hot = sum(1 for i in range(300000) if i % 3 == 0 or i % 20000 == hot)
    assert sum(1 for r in rows if r.apno == f"CE-{hot}") == expected_hot
    assert "isFinalPlan=true" in plan and "AQEShuffleRead skewed" in plan


def test_hot_permit_join_is_split_and_whole(spark, tmp_path):
    """Half of all status entries belong to one permit."""
    start = F.lit("2022-01-01").cast("timestamp_ntz")
    issued = F.lit("2022-01-02").cast("timestamp_ntz")
    permits, log = str(tmp_path / "permits"), str(tmp_path / "log")
    spark.range(0, 20000).select(F.col("id").alias("apbldgkey"), issued.alias("issdttm")).write.parquet(permits)
    spark.range(0, 400000).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(F.col("id") % 20000).alias("apbldgkey"),
        F.when(F.col("id") % 4 < 2, F.lit("Under Review")).otherwise(F.lit("Contractor License")).alias("code"),
        (start + F.make_dt_interval(secs=F.col("id"))).alias("statusdttm"),
    ).repartition(8).write.parquet(log)
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        df = milestone_interval(spark.read.parquet(permits), spark.read.parquet(log))
        hot = [r for r in df.collect() if r.apbldgkey == 7]
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # The last end entry before issue is that of second 86398.
    assert [(r.rev_start_ts, r.rev_end_ts) for r in hot] == [(dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1, 23, 59, 58))]
    assert "isFinalPlan=true" in out.getvalue() and "AQEShuffleRead skewed" in out.getvalue()


@pytest.mark.parametrize("job", [P.review_turnaround, P.review_turnaround_exact, P.review_cycles])
def test_review_reports_split_a_hot_permit(spark, tmp_path, job):
    """Half of all status entries belong to one permit; some have none."""
    start = F.lit("2022-01-03").cast("timestamp_ntz")
    spark.range(0, 20000).select(
        F.col("id").alias("apbldgkey"), F.concat(F.lit("BLD-"), "id").alias("apno"), F.lit("PEXP hall").alias("apname"),
        F.lit("Issued").alias("appl_milestone"), F.lit("1").alias("prclid"), F.lit("Electronic").alias("plansubmittal"),
        start.alias("apdttm"), F.lit("2022-01-14").cast("timestamp_ntz").alias("issdttm"),
    ).write.parquet(str(tmp_path / "bldgappl.parquet"))
    spark.range(0, 400000).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(F.col("id") % 19000).alias("apbldgkey"),
        F.when(F.col("id") % 4 < 2, F.lit("Under Review")).otherwise(F.lit("Contractor License")).alias("code"),
        (start + F.make_dt_interval(secs=F.col("id"))).alias("statusdttm"),
    ).repartition(8).write.parquet(str(tmp_path / "bldgstatuslog.parquet"))
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        df = job(spark, str(tmp_path))
        rows = {r.apno: r for r in df.collect()}
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == 20000
    hot, none = rows["BLD-7"], rows["BLD-19500"]
    if job is P.review_cycles:
        assert (hot.review_cycles, none.review_cycles) == (100000 + len([i for i in range(7, 400000, 19000) if i % 4 == 1]), 0)
    else:
        assert (hot.wrk_days_under_rev, none.wrk_days_under_rev) == (5, None)
    assert "isFinalPlan=true" in out.getvalue() and "AQEShuffleRead skewed" in out.getvalue()
