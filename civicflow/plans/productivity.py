"""Staff-productivity snapshots and their summaries.

Two snapshot tables are rebuilt together from one pinned run time:
``noc_aprvls`` (notice-of-commencement approvals) and ``tl_completions``
(trade-licence attachments). Each rebuild is a plain overwrite of a Parquet
folder, which also works on a first run; rerunning with the same inputs and
run time gives identical tables, so a rerun repairs a partial earlier run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.functions import text as T
from civicflow.operators import calendar as C
from civicflow.operators import permits as P
from civicflow.operators import staff as ST
from civicflow.session import job_folder, path_tag, resolve_as_of
from civicflow.sources.tables import Tables

NOC_CONDITION = "RecvdNOC"
NOC_TABLE = "noc_aprvls"
COMPLETIONS_TABLE = "tl_completions"


def start_of_previous_year(as_of: _dt.datetime) -> _dt.datetime:
    """1 January of the year before the run time: the snapshots' cut-off."""
    return _dt.datetime(as_of.year - 1, 1, 1)


def snapshot_folder(spark: SparkSession, tables_dir: str, table: str) -> str:
    return job_folder(spark, "tables", path_tag(tables_dir), table)


def noc_approval_rows(t: Tables, as_of: _dt.datetime) -> DataFrame:
    """Distinct notice-of-commencement conditions approved (or not) since 1
    January of last year, with approver name and calendar attributes."""
    cond = t.bldgcond.filter(
        T.text_eq("condtype", NOC_CONDITION)
        & (F.col("aprvdttm") >= D.ts_literal(start_of_previous_year(as_of)))
    )
    permits = t.bldgappl.select("apbldgkey", "apno", "apdttm")
    rows = cond.join(permits, "apbldgkey")
    rows = ST.resolve_names(rows, "aprvby", t.staff, "approver", active_only=False)
    rows = C.with_calendar(rows, "aprvdttm", fiscal=False)
    return rows.select(
        "apno",
        P.appl_type().alias("appl_type"),
        "apdttm",
        "condtype",
        F.col("approver").alias("aprvby"),
        "aprvdttm",
        F.hour("aprvdttm").cast("int").alias("hour"),
        "aprved",
        F.col("cal_yr").cast("int").alias("cal_yr"),
        "day_name",
        F.col("month").cast("int").alias("month"),
        "month_name",
        D.date_literal(as_of.date()).alias("run_date"),
    ).distinct()


def license_completion_rows(t: Tables, as_of: _dt.datetime) -> DataFrame:
    """One row per licence-attachment link uploaded since 1 January of last
    year (repeated links kept), with licence type, uploader and calendar."""
    links = t.tlattach.filter(
        F.col("attchmtid").isNotNull()
        & (F.col("adddttm") >= D.ts_literal(start_of_previous_year(as_of)))
    )
    rows = ST.resolve_names(links, "addby", t.staff, "fullname", active_only=False)
    rows = C.with_calendar(rows, "adddttm", fiscal=False)
    return rows.select(
        "licenseno",
        T.text_before_digit("licenseno").alias("license_type"),
        F.col("d").alias("date"),
        F.hour("adddttm").cast("int").alias("hour"),
        "fullname",
        F.col("cal_yr").cast("int").alias("cal_yr"),
        "day_name",
        F.col("month").cast("int").alias("month"),
        "month_name",
        D.date_literal(as_of.date()).alias("run_date"),
        "adddttm",
    )


def _replace(df: DataFrame, target: str) -> None:
    df.write.mode("overwrite").parquet(target)


def noc_approvals(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime | str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the ``noc_aprvls`` snapshot and return its rows as stored.
    Written in order of approval flag, then latest approval first."""
    as_of = resolve_as_of(spark, as_of)
    target = target or snapshot_folder(spark, tables_dir, NOC_TABLE)
    rows = noc_approval_rows(Tables(spark, tables_dir), as_of)
    _replace(rows.orderBy(F.asc("aprved"), F.desc("aprvdttm")), target)
    return spark.read.parquet(target)


def license_completions(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime | str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the ``tl_completions`` snapshot and return its rows as stored.
    Written latest upload first, then by licence number."""
    as_of = resolve_as_of(spark, as_of)
    target = target or snapshot_folder(spark, tables_dir, COMPLETIONS_TABLE)
    rows = license_completion_rows(Tables(spark, tables_dir), as_of)
    ordered = rows.orderBy(F.desc("adddttm"), F.asc("licenseno")).drop("adddttm")
    _replace(ordered, target)
    return spark.read.parquet(target)


def refresh_productivity(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime | str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Scheduled entry point: rebuild ``noc_aprvls`` then ``tl_completions``
    under ``target`` from one run time. Returns one row per table written."""
    as_of = resolve_as_of(spark, as_of)
    root = target or job_folder(spark, "tables", path_tag(tables_dir))
    written = []
    for table, build in ((NOC_TABLE, noc_approvals), (COMPLETIONS_TABLE, license_completions)):
        out = build(spark, tables_dir, as_of=as_of, target=f"{root.rstrip('/')}/{table}")
        written.append((table, out.count(), as_of.date()))
    return spark.createDataFrame(written, "table_name string, row_count bigint, run_date date")


def noc_approvals_by_staff_month(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Approval snapshot rows tabulated per approver and month."""
    rows = noc_approval_rows(Tables(spark, tables_dir), resolve_as_of(spark, as_of))
    return rows.groupBy("aprvby", "cal_yr", "month").agg(
        F.count(F.lit(1)).alias("conditions"),
        F.count(F.when(T.text_eq("aprved", "Y"), 1)).alias("approved"),
        F.count_distinct("apno").alias("permits"),
    )


def license_completions_by_tech_month(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Licence attachment completions per uploader, month and licence type."""
    rows = license_completion_rows(Tables(spark, tables_dir), resolve_as_of(spark, as_of))
    return rows.groupBy("fullname", "cal_yr", "month", "license_type").agg(
        F.count(F.lit(1)).alias("completions"),
        F.count_distinct("licenseno").alias("licences"),
    )


def approvals_by_weekday_hour(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Approval snapshot rows per weekday and hour, with their share of all."""
    rows = noc_approval_rows(Tables(spark, tables_dir), resolve_as_of(spark, as_of))
    per = rows.groupBy("day_name", "hour").agg(F.count(F.lit(1)).alias("approvals"))
    # At most 7 x 24 groups, so the grand total is a window over a tiny result.
    total = F.sum("approvals").over(Window.partitionBy())
    return per.withColumn("share", F.col("approvals") / total)


def license_type_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence type prefix of every distinct licence number and how many
    licences carry the number."""
    t = Tables(spark, tables_dir)
    return (
        t.tlattach.filter(F.col("licenseno").isNotNull())
        .groupBy("licenseno")
        .agg(F.count_distinct("apkey").alias("licences"))
        .select("licenseno", T.text_before_digit("licenseno").alias("license_type"), "licences")
    )


def unresolved_staff_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staff ids on reviews, conditions and attachments that match no
    one in the staff directory, with how many rows carry each."""
    t = Tables(spark, tables_dir)
    typed = (
        t.bldgreview.select(F.lit("bldgreview").alias("source"), F.col("assignto").alias("typed_id"))
        .unionByName(t.bldgcond.select(F.lit("bldgcond").alias("source"), F.col("aprvby").alias("typed_id")))
        .unionByName(t.tlattach.select(F.lit("tlattach").alias("source"), F.col("addby").alias("typed_id")))
        .filter(F.col("typed_id").isNotNull())
        .groupBy("source", "typed_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = t.staff.select(T.fold("empid").alias("_key"))
    return typed.join(known, T.fold("typed_id") == F.col("_key"), "left_anti")


def staff_id_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who may be meant by each typed staff id that matches no one: the
    employees whose id is one typing error away.

    One row per source, typed id and suggestion, with the number of rows that
    carry the id and of suggestions for it. An id without any has one row, with
    0 suggestions and a NULL empid. A single suggestion can be applied as it
    is; several need someone to look."""
    unknown = unresolved_staff_ids(spark, tables_dir)
    near = ST.ids_within_one_edit(unknown, Tables(spark, tables_dir).staff)
    counts = near.groupBy("id_key").agg(F.count(F.lit(1)).alias("suggestions"))
    return (
        unknown.withColumn("id_key", T.fold("typed_id"))
        .join(near.join(counts, "id_key"), "id_key", "left")
        .select("source", "typed_id", "rows", F.coalesce("suggestions", F.lit(0)).cast("long").alias("suggestions"), "empid", "fullname")
    )
