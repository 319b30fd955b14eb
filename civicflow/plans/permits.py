"""Permit reports: review backlog, milestone intervals, working-day
turnaround, issuance and status history."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.functions import text as T
from civicflow.operators import permits as P
from civicflow.operators import sequences as S
from civicflow.operators import staff as ST
from civicflow.session import job_folder, path_tag, resolve_as_of
from civicflow.operators.valuation import parcel_valuation as summarise_valuation
from civicflow.sources.tables import Tables


def years_before(ts: _dt.datetime, years: int) -> _dt.datetime:
    """Shift back by whole years keeping the time of day; 29 February maps to
    28 February in a non-leap target year."""
    try:
        return ts.replace(year=ts.year - years)
    except ValueError:
        return ts.replace(year=ts.year - years, day=28)


def open_permit_reviews(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime | str | None = None,
    years: int = 5,
) -> DataFrame:
    """Unfinished relevant plan reviews on live permits, due within the last
    ``years`` years or later, with the assignee's active name, due date,
    review category and express / private-provider flags. Ordered by due
    date."""
    as_of = resolve_as_of(spark, as_of)
    t = Tables(spark, tables_dir)
    reviews = P.open_reviews(t.bldgreview).filter(
        F.col("suspdt") > D.ts_literal(years_before(as_of, years))
    ).select("apbldgkey", "dept", "descript", "assignto", "relevantreview", "suspdt")
    permits = t.bldgappl.filter(
        ~T.text_in("appl_milestone", P.CLOSED_MILESTONES)
        & F.col("apname").isNotNull()
        & ~F.col("apname").ilike("%test%")
        & F.col("bldgapplstatus").isNotNull()
        & T.text_ne("bldgapplstatus", "Finaled")
    )
    rows = reviews.join(permits, "apbldgkey")
    rows = ST.resolve_names(rows, "assignto", t.staff, "fullname", active_only=True)
    return rows.select(
        "apno",
        P.appl_type().alias("appl_type"),
        "apname",
        "fullname",
        P.work_type().alias("worktype"),
        "bldgapplstatus",
        "appl_milestone",
        "relevantreview",
        F.to_date("suspdt").alias("duedttm"),
        "dept",
        "descript",
        P.review_type().alias("review_type"),
        P.flag("iss_permit_express", "proc_permit_express").alias("permit_exp"),
        P.flag("iss_private_provider", "proc_private_provider").alias("private_provider"),
        D.date_literal(as_of.date()).alias("run_date"),
    ).orderBy("duedttm")


def milestone_interval(
    spark: SparkSession,
    tables_dir: str,
    start_code: str = P.START_CODE,
    end_code: str = P.END_CODE,
) -> DataFrame:
    """Per issued permit: first 'Under Review' date and the last 'Contractor
    License' date before issuance, or the first one after it."""
    t = Tables(spark, tables_dir)
    permits = t.bldgappl.select("apbldgkey", "apno", "issdttm")
    iv = P.milestone_interval(permits, t.bldgstatuslog, start_code, end_code)
    return iv.select(
        "apno",
        F.to_date("rev_start_ts").alias("rev_start"),
        F.to_date("rev_end_ts").alias("rev_end"),
        "end_before_issue",
    )


def review_turnaround(
    spark: SparkSession,
    tables_dir: str,
    parcel_ids: Sequence[str] | None = None,
    name_prefix: str = "PEXP",
    mode: str = "legacy",
) -> DataFrame:
    """Working days under review and from application to issuance for issued
    express permits. ``mode="legacy"`` uses the long-standing report formula
    (see ``legacy_working_days``, which miscounts some weekend ends);
    ``mode="exact"`` counts Monday-Friday dates and gives NULL for reversed
    spans. ``parcel_ids`` restricts the parcels; None takes every permit with
    a recorded parcel. Ordered by issue date, latest first."""
    days = {"legacy": D.legacy_working_days, "exact": D.business_days}[mode]
    t = Tables(spark, tables_dir)
    parcel = F.col("prclid").isNotNull()
    if parcel_ids is not None:
        parcel = T.text_in("prclid", parcel_ids)
    permits = t.bldgappl.filter(
        F.col("issdttm").isNotNull()
        & parcel
        & (T.fold(T.left("apname", len(name_prefix))) == F.lit(T.fold_literal(name_prefix)))
        & F.col("plansubmittal").isNotNull()
        & T.text_ne("plansubmittal", "No Plans Required")
    ).select("apbldgkey", "apno", "apname", "appl_milestone", "apdttm", "issdttm")
    rows = P.milestone_interval(permits, t.bldgstatuslog, keep_all=True)
    return rows.select(
        "apno",
        "apname",
        "appl_milestone",
        F.to_date("apdttm").alias("appl_date"),
        F.to_date("issdttm").alias("issdttmfmt"),
        days("rev_start_ts", "rev_end_ts").alias("wrk_days_under_rev"),
        days("apdttm", "issdttm").alias("wrk_days_to_iss"),
    ).orderBy(F.desc("issdttmfmt"), "apno")


def review_turnaround_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True Monday-Friday working days under review and to issuance for every
    issued permit (no holidays)."""
    t = Tables(spark, tables_dir)
    permits = t.bldgappl.filter(F.col("issdttm").isNotNull()).select(
        "apbldgkey", "apno", "apdttm", "issdttm"
    )
    rows = P.milestone_interval(permits, t.bldgstatuslog, keep_all=True)
    return rows.select(
        "apno",
        P.appl_type().alias("appl_type"),
        D.business_days("rev_start_ts", "rev_end_ts").alias("wrk_days_under_rev"),
        D.business_days("apdttm", "issdttm").alias("wrk_days_to_iss"),
    )


def permit_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permit type, demolition work-type override and review category."""
    return P.permit_classify(Tables(spark, tables_dir).bldgappl)


def permit_flag_precedence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Express and private-provider flags: issued report, else in-process, else N."""
    return P.permit_flags(Tables(spark, tables_dir).bldgappl)


def address_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest parcel id recorded on the permits of each address."""
    return P.address_parcel(Tables(spark, tables_dir).bldgappl)


def permit_issuance_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permits issued per type and month with mean true working days from
    application to issuance; reversed spans are counted separately."""
    t = Tables(spark, tables_dir)
    rows = t.bldgappl.filter(F.col("issdttm").isNotNull()).select(
        P.appl_type().alias("appl_type"),
        F.year("issdttm").cast("int").alias("cal_yr"),
        F.month("issdttm").cast("int").alias("month"),
        D.business_days("apdttm", "issdttm").alias("bd"),
    )
    return rows.groupBy("appl_type", "cal_yr", "month").agg(
        F.count(F.lit(1)).alias("permits_issued"),
        F.avg("bd").alias("avg_working_days"),
        F.count(F.when(F.col("bd").isNull(), 1)).alias("with_negative_span"),
    )


def current_status(statuslog: DataFrame) -> DataFrame:
    """Latest entry per permit (ties to the greatest code) and the number of
    log rows of the permit. A single partial+final aggregate."""
    latest = F.max(F.when(F.col("statusdttm").isNotNull(), F.struct("statusdttm", "code")))
    agg = statuslog.groupBy("apbldgkey").agg(latest.alias("_l"), F.count(F.lit(1)).alias("entries"))
    return agg.filter(F.col("_l").isNotNull()).select(
        "apbldgkey", F.col("_l.code").alias("code"), F.col("_l.statusdttm").alias("statusdttm"), "entries"
    )


def permit_current_status(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write (or replace) the current-status table and return it as read back.

    ``target`` defaults to a folder under the shared root keyed by the input
    folder."""
    t = Tables(spark, tables_dir)
    target = target or job_folder(spark, "tables", path_tag(tables_dir), "permit_current_status")
    current_status(t.bldgstatuslog).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def permit_status_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each distinct status entry lasted until the permit's next status
    time, in days."""
    t = Tables(spark, tables_dir)
    entries = t.bldgstatuslog.filter(F.col("statusdttm").isNotNull()).select(
        "apbldgkey", "code", "statusdttm"
    ).distinct()
    rows = S.next_time(entries, "apbldgkey", "statusdttm", "next_statusdttm")
    return rows.select(
        "apbldgkey",
        "code",
        "statusdttm",
        "next_statusdttm",
        (D.seconds_between("statusdttm", "next_statusdttm") / F.lit(86400.0)).alias("dwell_days"),
    )


def review_backlog_by_dept(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Open relevant reviews per department, overdue ones and oldest due time."""
    as_of = resolve_as_of(spark, as_of)
    reviews = P.open_reviews(Tables(spark, tables_dir).bldgreview)
    return reviews.groupBy("dept").agg(
        F.count(F.lit(1)).alias("open_reviews"),
        F.count(F.when(F.col("suspdt") < D.ts_literal(as_of), 1)).alias("overdue_reviews"),
        F.min("suspdt").alias("oldest_due"),
    )


def reviewer_workload(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Per reviewer id: open, overdue and completed reviews and the name from
    the staff directory (any identity)."""
    as_of = resolve_as_of(spark, as_of)
    t = Tables(spark, tables_dir)
    open_ = F.col("compdttm").isNull()
    per = (
        t.bldgreview.filter(F.col("assignto").isNotNull())
        .groupBy(T.fold("assignto").alias("reviewer"))
        .agg(
            F.count(F.when(open_, 1)).alias("open_reviews"),
            F.count(F.when(open_ & (F.col("suspdt") < D.ts_literal(as_of)), 1)).alias("overdue_reviews"),
            F.count(F.when(~open_, 1)).alias("completed_reviews"),
        )
    )
    per = ST.resolve_names(per, "reviewer", t.staff, "fullname", active_only=False)
    return per.select("reviewer", "fullname", "open_reviews", "overdue_reviews", "completed_reviews")


def review_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of completed reviews finished by their due time, per department
    and month of completion."""
    t = Tables(spark, tables_dir)
    done = t.bldgreview.filter(F.col("compdttm").isNotNull() & F.col("suspdt").isNotNull())
    out = done.groupBy(
        "dept", F.year("compdttm").cast("int").alias("cal_yr"), F.month("compdttm").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("completed"),
        F.count(F.when(F.col("compdttm") <= F.col("suspdt"), 1)).alias("on_time"),
    )
    return out.withColumn("on_time_rate", F.col("on_time") / F.col("completed"))


def staff_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff id to name in both lookup modes."""
    return ST.staff_directory(Tables(spark, tables_dir).staff)


def review_cycles(spark: SparkSession, tables_dir: str, start_code: str = P.START_CODE) -> DataFrame:
    """Rework in plan review: per issued permit, how many times it entered
    review before issuance (distinct entry times), when it first did, and
    the Monday-Friday working days from that first review to issuance."""
    t = Tables(spark, tables_dir)
    permits = t.bldgappl.filter(F.col("issdttm").isNotNull()).select("apbldgkey", "apno", "issdttm")
    entries = (
        t.bldgstatuslog.filter(F.col("statusdttm").isNotNull() & T.text_eq("code", start_code))
        .select(F.col("apbldgkey").alias("_k"), "statusdttm")
        .distinct()
    )
    # The inner join can be split for a permit with very many entries; its
    # result is one row for each permit when the others are added.
    rows = permits.join(entries, (F.col("apbldgkey") == F.col("_k")) & (F.col("statusdttm") < F.col("issdttm")))
    found = rows.groupBy(F.struct("apbldgkey").alias("_permit")).agg(
        F.count(F.lit(1)).alias("review_cycles"), F.min("statusdttm").alias("first_review")
    ).select("_permit.*", "review_cycles", "first_review")
    return permits.join(found, "apbldgkey", "left").select(
        "apno",
        P.appl_type().alias("appl_type"),
        F.coalesce("review_cycles", F.lit(0)).cast("long").alias("review_cycles"),
        "first_review",
        D.business_days("first_review", "issdttm").alias("wrk_days_review_to_iss"),
    )


def parcel_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest market, assessed, exempt and taxable value and taxes per parcel
    and land use on the assessment roll."""
    return summarise_valuation(Tables(spark, tables_dir).parcelroll)
