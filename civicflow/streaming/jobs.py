"""The streaming jobs.

Each job, called without ``every``, processes everything that has arrived
and returns its maintained table. Called with ``every`` (e.g. "1 minute") it
keeps running on that processing-time trigger and returns the running
StreamingQuery; the maintained table is then read from ``target``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.functions import text as T
from civicflow.operators import enforcement as E
from civicflow.operators import permits as P
from civicflow.session import resolve_as_of
from civicflow.streaming import runner as R


def stream_case_intake_monthly(
    spark: SparkSession,
    tables_dir: str,
    checkpoint: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
    every: str | None = None,
):
    """Monthly case intake per case type, maintained as case rows arrive.

    No watermark is used on purpose: migrated legacy rows may arrive years
    late and must still be counted. The state is one counter per month and
    case type, which stays small however many cases arrive."""
    cp, out = R.locations(spark, tables_dir, "stream_case_intake_monthly", checkpoint, target)
    cases = R.table_stream(spark, tables_dir, "caseinfo", max_files_per_trigger, source)
    counts = cases.groupBy(
        F.year(F.to_date("adddttm")).cast("int").alias("cal_yr"),
        F.month(F.to_date("adddttm")).cast("int").alias("month"),
        F.col("apdesc").alias("case_type"),
    ).agg(F.count(F.lit(1)).alias("num_cases"))
    query = R.run_stream(counts, "complete", R.overwrite_to(out), cp, "case_intake", every)
    if every:
        return query
    return R.read_or_empty(spark, out, "cal_yr int, month int, case_type string, num_cases bigint")


def stream_action_request_sources(
    spark: SparkSession,
    tables_dir: str,
    checkpoint: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
    every: str | None = None,
):
    """Running counts of action-request log rows by the source their comment
    states (Staff, Citizen, Referral, Anonymous, or '')."""
    cp, out = R.locations(spark, tables_dir, "stream_action_request_sources", checkpoint, target)
    logs = R.table_stream(spark, tables_dir, "caselog", max_files_per_trigger, source)
    labels = E.action_requests(logs).select(
        T.source_label(T.request_hint("comments"), F.lit("")).alias("label")
    )
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    query = R.run_stream(counts, "complete", R.overwrite_to(out), cp, "action_request_sources", every)
    if every:
        return query
    return R.read_or_empty(spark, out, "label string, rows bigint")


def stream_open_review_backlog(
    spark: SparkSession,
    tables_dir: str,
    checkpoint: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
    every: str | None = None,
):
    """Live count of open relevant plan reviews and oldest due time per
    department."""
    cp, out = R.locations(spark, tables_dir, "stream_open_review_backlog", checkpoint, target)
    reviews = R.table_stream(spark, tables_dir, "bldgreview", max_files_per_trigger, source)
    backlog = P.open_reviews(reviews).groupBy("dept").agg(
        F.count(F.lit(1)).alias("open_reviews"), F.min("suspdt").alias("oldest_due")
    )
    query = R.run_stream(backlog, "complete", R.overwrite_to(out), cp, "open_review_backlog", every)
    if every:
        return query
    return R.read_or_empty(spark, out, "dept string, open_reviews bigint, oldest_due timestamp_ntz")


def _newest_base(spark: SparkSession, target: str):
    """The newest base whose write completed: bases are trusted only once
    their one-row marker (``base_done/upto=<id>``) exists, so a base left
    partial by a crash is ignored and rebuilt on replay."""
    done = R.read_or_empty(spark, f"{target}/base_done", "ok int, upto long")
    row = done.agg(F.max("upto").alias("upto")).first()
    return row.upto


def _upserted_table(spark: SparkSession, target: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A keyed table kept as change sets: ``merge`` reduces the rows of a key to
    one, over the latest compacted base (if any) and every change set written
    after it. Older change sets are skipped by partition pruning."""
    upto = _newest_base(spark, target)
    changes = R.read_or_empty(spark, f"{target}/changes", schema + ", batch long")
    if upto is None:
        return merge(changes.drop("batch"))
    base = spark.read.parquet(f"{target}/base").filter(F.col("upto") == upto).drop("upto")
    newer = changes.filter(F.col("batch") > upto).drop("batch")
    return merge(base.unionByName(newer))


def _compact(spark: SparkSession, target: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold the change sets into a new base snapshot (``base/upto=<batch>``)
    so later reads touch only the base and newer change sets. Nothing is
    deleted. Returns the last batch folded in (None when there is none)."""
    changes = R.read_or_empty(spark, f"{target}/changes", schema + ", batch long")
    last = changes.agg(F.max("batch").alias("b")).first().b
    if last is None or last == _newest_base(spark, target):
        return last
    _upserted_table(spark, target, schema, merge).write.mode("overwrite").parquet(f"{target}/base/upto={last}")
    spark.createDataFrame([(1,)], "ok int").write.mode("overwrite").parquet(f"{target}/base_done/upto={last}")
    return last


CURRENT_STATUS_SCHEMA = "apbldgkey bigint, code string, statusdttm timestamp_ntz"


def _latest(df: DataFrame) -> DataFrame:
    latest = df.groupBy("apbldgkey").agg(F.max(F.struct("statusdttm", "code")).alias("l"))
    return latest.select("apbldgkey", F.col("l.code").alias("code"), F.col("l.statusdttm").alias("statusdttm"))


def current_status_table(spark: SparkSession, target: str) -> DataFrame:
    """The current-status table: the newest entry per permit (ties to the
    greatest code)."""
    return _upserted_table(spark, target, CURRENT_STATUS_SCHEMA, _latest)


def compact_current_status(spark: SparkSession, target: str) -> int | None:
    """Fold the change sets of the current-status table into a new base."""
    return _compact(spark, target, CURRENT_STATUS_SCHEMA, _latest)


def stream_permit_current_status(
    spark: SparkSession,
    tables_dir: str,
    checkpoint: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
    compact_every: int = 50,
    every: str | None = None,
):
    """Keep a current-status table per permit up to date from arriving status
    entries, tolerating out-of-order arrival.

    Every micro-batch reduces its entries to the newest per permit and upserts
    them as one keyed change set (``changes/batch=<id>``, replaced when a
    batch is replayed). Reading the table keeps, per permit, the newest entry
    of all change sets, so an older entry arriving later never replaces a
    newer one. No streaming state is kept, so the job does not hold one row
    per permit in memory. Every ``compact_every`` batches the change sets
    are folded into a new base (see ``compact_current_status``).

    With ``every`` the job keeps running on that trigger and returns the
    StreamingQuery; ``current_status_table(spark, target)`` reads the table."""
    cp, out = R.locations(spark, tables_dir, "stream_permit_current_status", checkpoint, target)
    entries = R.table_stream(spark, tables_dir, "bldgstatuslog", max_files_per_trigger, source).filter(
        F.col("statusdttm").isNotNull()
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _latest(batch).write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_current_status(spark, out)

    query = R.run_stream(entries, "append", upsert, cp, "permit_current_status", every)
    if every:
        return query
    return current_status_table(spark, out)


INSPECTED_SCHEMA = "apcasekey bigint, case struct<adddttm: timestamp_ntz, apdesc: string>, inspected timestamp_ntz"


def _first_inspected(df: DataFrame) -> DataFrame:
    return df.groupBy("apcasekey").agg(F.max("case").alias("case"), F.min("inspected").alias("inspected"))


def overdue_inspections(spark: SparkSession, target: str, as_of: _dt.datetime | str | None = None, days: int = 30) -> DataFrame:
    """The alert list at a run time, from what has arrived at ``target``: cases
    whose first inspection did not come within ``days`` x 24 hours of opening.
    Cases fall due as time passes, also while nothing arrives."""
    cases = _upserted_table(spark, target, INSPECTED_SCHEMA, _first_inspected).select(
        "apcasekey", F.col("case.apdesc").alias("apdesc"), F.col("case.adddttm").alias("adddttm"),
        (F.col("case.adddttm") + F.make_dt_interval(F.lit(days))).alias("deadline"), "inspected",
    )
    late = F.col("inspected").isNull() | (F.col("inspected") > F.col("deadline"))
    return E.typed_cases(cases).filter((F.col("deadline") <= D.ts_literal(resolve_as_of(spark, as_of))) & late).select(
        "apcasekey", F.col("apdesc").alias("case_type"), "adddttm", "deadline"
    )


def stream_overdue_inspections(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime | str | None = None,
    days: int = 30,
    checkpoint: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    cases_source: str | None = None,
    inspections_source: str | None = None,
    compact_every: int = 50,
    every: str | None = None,
):
    """Cases not inspected within ``days`` days of opening, from case and
    inspection rows that arrive as two streams in any order.

    A watermarked join of the streams would have to drop late rows. Each
    micro-batch is instead reduced to one row per case, with its opening and its
    earliest inspection as far as known, and written as a change set, which a
    replayed batch replaces. The list follows from all of them, so an inspection
    that arrives late takes its case off again.

    ``alerts`` under ``target`` holds the list at the run time, written anew
    when all has been read, and when a running job folds its change sets.
    ``overdue_inspections`` gives the list at any other time."""
    cp, out = R.locations(spark, tables_dir, "stream_overdue_inspections", checkpoint, target)
    as_of = resolve_as_of(spark, as_of)
    cases = R.table_stream(spark, tables_dir, "caseinfo", max_files_per_trigger, cases_source).select(
        "apcasekey", F.struct("adddttm", "apdesc").alias("case"), F.lit(None).cast("timestamp_ntz").alias("inspected")
    )
    inspections = R.table_stream(spark, tables_dir, "caseinsp", max_files_per_trigger, inspections_source).select(
        "apcasekey", F.lit(None).cast("struct<adddttm: timestamp_ntz, apdesc: string>").alias("case"),
        F.col("compdttm").alias("inspected"),
    ).filter("inspected is not null")

    def publish() -> None:
        overdue_inspections(spark, out, as_of, days).write.mode("overwrite").parquet(f"{out}/alerts")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _first_inspected(batch).write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            _compact(spark, out, INSPECTED_SCHEMA, _first_inspected)
            publish()

    query = R.run_stream(cases.unionByName(inspections), "append", upsert, cp, "overdue_inspections", every)
    if every:
        return query
    publish()
    return spark.read.parquet(f"{out}/alerts")
