"""Code-enforcement reports: volume, inspection lag, hearings, sources and
violations.

Shared rules: strings compare ignoring case and trailing spaces; a case type
groups its spellings and shows the smallest one; the fiscal year starts on
1 October; ``as_of`` is the single pinned report time of the run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicflow.functions import dates as D
from civicflow.functions import text as T
from civicflow.operators import calendar as C
from civicflow.operators import enforcement as E
from civicflow.session import resolve_as_of
from civicflow.sources.sinks import temp_stage
from civicflow.sources.tables import Tables


def _monthly_keys(df: DataFrame) -> DataFrame:
    """Add cal_yr, month of d and the folded case-type key."""
    return df.withColumns(
        {
            "cal_yr": F.year("d").cast("int"),
            "month": F.month("d").cast("int"),
            "type_key": T.fold("apdesc"),
        }
    )


def _inspection_measures(rows: DataFrame, keys: Sequence[str], clamp: bool) -> DataFrame:
    """Per group: num_cases (rows), num_inspected (rows with a first
    inspection), days_to_insp (sum of lags over all rows of the group, NULL
    when none was inspected) and case_hearing_count.

    The rows are first hash-aggregated per group *and stored spelling*; the
    smallest spelling is then picked over that tiny result, so no
    sort-based aggregate runs over the case rows."""
    lag = E.inspection_lag("first_inspection_date", "d", clamp)
    per_spelling = rows.groupBy(*keys, "apdesc").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("first_inspection_date").alias("n_insp"),
        F.sum(lag).alias("lag_sum"),
        F.count("hearing_rows").alias("n_hear"),
    )
    return per_spelling.groupBy(*keys).agg(
        F.min("apdesc").alias("case_type"),
        F.sum("n").cast("long").alias("num_cases"),
        F.sum("n_insp").cast("long").alias("num_inspected"),
        F.sum("lag_sum").alias("lag_sum"),
        F.sum("n_hear").cast("long").alias("case_hearing_count"),
    ).withColumn("days_to_insp", F.col("lag_sum").cast("double") / F.col("num_cases"))


def _smallest_spelling(per_spelling: DataFrame, keys: Sequence[str], label: str, out: str, counts: Sequence[str]) -> DataFrame:
    """Combine per-spelling partial counts into one row per group showing the
    smallest spelling. Counts must be additive across spellings."""
    return per_spelling.groupBy(*keys).agg(
        F.min(label).alias(out), *[F.sum(c).cast("long").alias(c) for c in counts]
    )


def _report_cases(t: Tables, first_fy: int, excluded_type: str) -> DataFrame:
    cases = t.caseinfo.filter(C.fiscal_range("adddttm", first_fy))
    return E.typed_cases(cases, excluded_type).withColumn("d", F.to_date("adddttm"))


def case_inspection_monthly(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime | str | None = None,
    first_fy: int = 2020,
    excluded_type: str = E.EXCLUDED_CASE_TYPE,
) -> DataFrame:
    """Monthly volume by case type for geocoded cases: cases, cases inspected
    before the run time, mean days to first inspection (early inspections
    count as 0 days; uninspected cases stay in the denominator) and cases with
    a board hearing. Ordered by year and month."""
    as_of = resolve_as_of(spark, as_of)
    t = Tables(spark, tables_dir)
    cases = _report_cases(t, first_fy, excluded_type).filter(
        F.col("centlat").isNotNull() & F.col("centlon").isNotNull()
    )
    first = E.first_inspection(t.caseinsp, as_of)
    hearings = E.hearing_cases(t.casehearing)
    rows = (
        cases.select("apcasekey", "apdesc", "d")
        .join(first, "apcasekey", "left")
        .join(hearings, F.col("apcasekey") == F.col("casekey"), "left")
    )
    out = _inspection_measures(_monthly_keys(rows), ["cal_yr", "month", "type_key"], clamp=True)
    return out.select(
        "cal_yr",
        "month",
        D.month_name_of("month").alias("month_name"),
        "case_type",
        "num_cases",
        "num_inspected",
        "days_to_insp",
        "case_hearing_count",
    ).orderBy("cal_yr", "month", "case_type")


def violation_inspection_monthly(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime | str | None = None,
    first_fy: int = 2020,
    excluded_type: str = E.EXCLUDED_CASE_TYPE,
) -> DataFrame:
    """The monthly inspection measures split by violation group. Each case is
    weighted once per distinct (failed code, code section) pair it carries, so
    all four measures count expanded rows; lags are kept negative."""
    as_of = resolve_as_of(spark, as_of)
    t = Tables(spark, tables_dir)
    cases = _report_cases(t, first_fy, excluded_type).select("apcasekey", "apdesc", "d")
    codes = E.case_codes(t.casefailed)
    first = E.first_inspection(t.caseinsp, as_of)
    hearings = E.hearing_cases(t.casehearing)
    rows = (
        cases.join(first, "apcasekey", "left")
        .join(hearings, F.col("apcasekey") == F.col("casekey"), "left")
        .drop("casekey")
        .join(codes, F.col("apcasekey") == F.col("casekey"), "left")
        .withColumn("code_viol_grp", T.section_group("codesection"))
    )
    out = _inspection_measures(
        _monthly_keys(rows), ["cal_yr", "month", "type_key", "code_viol_grp"], clamp=False
    )
    return out.select(
        "cal_yr",
        "month",
        D.month_name_of("month").alias("month_name"),
        "case_type",
        "code_viol_grp",
        "num_cases",
        "num_inspected",
        "days_to_insp",
        "case_hearing_count",
    ).orderBy("cal_yr", "month", "case_type", "code_viol_grp")


def _case_groups(t: Tables, cases: DataFrame) -> DataFrame:
    """Cases joined to the violation groups of their failed codes; a case
    without failed codes is in group OTHER."""
    groups = t.casefailed.select(
        "casekey", T.section_group("codesection").alias("code_viol_grp")
    ).distinct()
    return cases.join(groups, F.col("apcasekey") == F.col("casekey"), "left").withColumn(
        "code_viol_grp", F.coalesce("code_viol_grp", F.lit("OTHER"))
    )


def violation_cases_monthly(
    spark: SparkSession,
    tables_dir: str,
    first_fy: int = 2020,
    excluded_type: str = E.EXCLUDED_CASE_TYPE,
) -> DataFrame:
    """Distinct cases by month, case type and violation group."""
    t = Tables(spark, tables_dir)
    cases = _report_cases(t, first_fy, excluded_type).select("apcasekey", "apno", "apdesc", "d")
    rows = _monthly_keys(_case_groups(t, cases))
    # Cases may share a case number under two spellings of a type, so numbers
    # are counted per folded type.
    out = rows.groupBy("cal_yr", "month", "type_key", "code_viol_grp").agg(
        F.min("apdesc").alias("case_type"), F.count_distinct("apno").alias("num_cases")
    )
    return out.select(
        "cal_yr",
        "month",
        D.month_name_of("month").alias("month_name"),
        "case_type",
        "code_viol_grp",
        "num_cases",
    ).orderBy("cal_yr", "month", "month_name", "case_type", "code_viol_grp")


def failed_code_ranking(
    spark: SparkSession,
    tables_dir: str,
    fiscal_yr: int = 2024,
    excluded_type: str = E.EXCLUDED_CASE_TYPE,
) -> DataFrame:
    """Distinct cases of one fiscal year per case type and failed code
    (cases without a failed code form the NULL code), ranked by count."""
    t = Tables(spark, tables_dir)
    cases = E.typed_cases(
        t.caseinfo.filter(C.fiscal_range("adddttm", fiscal_yr, fiscal_yr)), excluded_type
    ).select("apcasekey", "apno", "apdesc")
    codes = t.casefailed.select("casekey", "failedcode").distinct()
    rows = cases.join(codes, F.col("apcasekey") == F.col("casekey"), "left")
    out = rows.groupBy(T.fold("apdesc").alias("type_key"), "failedcode").agg(
        F.min("apdesc").alias("case_type"), F.count_distinct("apno").alias("num_cases")
    )
    return out.select("case_type", "failedcode", "num_cases").orderBy(
        F.desc("num_cases"), "case_type", "failedcode"
    )


def residential_cases(
    spark: SparkSession,
    tables_dir: str,
    keywords: Sequence[str] = E.RESIDENTIAL_KEYWORDS,
) -> DataFrame:
    """Cases on land whose use description mentions any keyword (any case)."""
    t = Tables(spark, tables_dir)
    return t.caseinfo.filter(E.residential_filter("dordesc", keywords)).select(
        "apcasekey", "apno", "dordesc"
    )


def residential_violations(
    spark: SparkSession,
    tables_dir: str,
    fiscal_yr: int = 2024,
    keywords: Sequence[str] = E.RESIDENTIAL_KEYWORDS,
    excluded_type: str = E.EXCLUDED_CASE_TYPE,
    stage_name: str = "residential_report_cases",
) -> DataFrame:
    """Distinct cases of one fiscal year on family or residential land, per
    failed code and finding comment (comments grouped ignoring case and
    trailing spaces, smallest spelling shown; NULL is its own group).

    The qualifying cases are staged once for the session as the temp view
    ``stage_name``: they are written out, and follow-up queries read them."""
    t = Tables(spark, tables_dir)
    staged = E.typed_cases(
        t.caseinfo.filter(C.fiscal_range("adddttm", fiscal_yr, fiscal_yr)), excluded_type
    ).filter(E.residential_filter("dordesc", keywords)).select("apcasekey", "apno")
    cases = temp_stage(staged, stage_name)
    failed = t.casefailed.filter(F.col("failedcode").isNotNull()).select(
        "casekey", "failedcode", "comments_search"
    )
    rows = cases.join(failed, F.col("apcasekey") == F.col("casekey")).withColumn(
        "comment_key", T.fold("comments_search")
    )
    # One case may carry two spellings of a comment, so distinct cases are
    # counted per folded comment, and the label is picked from the (few)
    # distinct spellings separately; both steps are hash aggregates.
    counts = rows.groupBy("failedcode", "comment_key").agg(F.count_distinct("apno").alias("num_cases"))
    labels = (
        rows.select("failedcode", "comment_key", "comments_search")
        .distinct()
        .groupBy("failedcode", "comment_key")
        .agg(F.min("comments_search").alias("comments_search"))
    )
    out = counts.join(labels, ["failedcode", "comment_key"], "left")
    return out.select("failedcode", "comments_search", "num_cases").orderBy(
        F.desc("num_cases"), "failedcode", "comments_search"
    )


def first_inspection(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Earliest completed inspection per case strictly before the run time."""
    return E.first_inspection(Tables(spark, tables_dir).caseinsp, resolve_as_of(spark, as_of))


def case_inspection_lag(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Per case: first inspection before the run time, the lag in days from
    opening (raw and clamped at 0) and whether it was inspected."""
    as_of = resolve_as_of(spark, as_of)
    t = Tables(spark, tables_dir)
    first = E.first_inspection(t.caseinsp, as_of)
    rows = t.caseinfo.select("apcasekey", "adddttm").join(first, "apcasekey", "left")
    return rows.select(
        "apcasekey",
        "first_inspection_date",
        E.inspection_lag("first_inspection_date", "adddttm", clamp=False).alias("lag_days"),
        E.inspection_lag("first_inspection_date", "adddttm", clamp=True).alias("lag_days_clamped"),
        F.col("first_inspection_date").isNotNull().alias("inspected"),
    )


def hearing_cases(
    spark: SparkSession,
    tables_dir: str,
    name: str = E.HEARING_NAME,
    excluded_result: str = E.EXCLUDED_HEARING_RESULT,
) -> DataFrame:
    """Cases with a board hearing whose result is known and not ICBH."""
    return E.hearing_cases(Tables(spark, tables_dir).casehearing, name, excluded_result)


def case_violation_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case expanded to its distinct failed codes with their group."""
    t = Tables(spark, tables_dir)
    return E.case_violation_groups(t.caseinfo, t.casefailed)


def fiscal_period_cases(
    spark: SparkSession, tables_dir: str, first_fy: int | None = 2020, last_fy: int | None = None
) -> DataFrame:
    """Cases with calendar and fiscal attributes, within a fiscal-year range."""
    return C.fiscal_period_cases(Tables(spark, tables_dir).caseinfo, first_fy, last_fy)


LOG_RANGE = (_dt.datetime(2020, 1, 1), _dt.datetime(2024, 6, 30))


def _in_range(c: str, lo: _dt.datetime, hi: _dt.datetime):
    return (F.col(c) >= D.ts_literal(lo)) & (F.col(c) < D.ts_literal(hi))


def log_source_hints(
    spark: SparkSession,
    tables_dir: str,
    lo: _dt.datetime = LOG_RANGE[0],
    hi: _dt.datetime = LOG_RANGE[1],
) -> DataFrame:
    """One row per action-request log row of a case dated in [lo, hi): the
    case number and the 16-character source hint after 'Type Of ' ('UNK' when
    the comment does not start that way).

    The log side can hold very hot cases; the join relies on adaptive
    execution's skew-join splitting rather than broadcasting the case side,
    whose size grows with the data."""
    t = Tables(spark, tables_dir)
    cases = t.caseinfo.filter(_in_range("casedttm", lo, hi)).select("apcasekey", "apno")
    logs = E.action_requests(t.caselog).select(
        "apcasekey", T.request_hint("comments", F.lit("UNK")).alias("src_fix")
    )
    return logs.join(cases, "apcasekey").select("apno", "src_fix")


def case_source_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One resolved intake source per case: the recorded source when it is not
    blank, else the highest-priority keyword found in its action-request
    hints, else ''. source_kind says which."""
    t = Tables(spark, tables_dir)
    inferred = E.inferred_sources(t.caselog)
    cases = t.caseinfo.select("apcasekey", "src").join(inferred, "apcasekey", "left")
    recorded = E.recorded_source()
    return cases.select(
        "apcasekey",
        F.coalesce(recorded, F.col("inferred"), F.lit("")).alias("label"),
        F.when(recorded.isNotNull(), F.lit("recorded"))
        .when(F.col("inferred").isNotNull(), F.lit("inferred"))
        .otherwise(F.lit("unknown"))
        .alias("source_kind"),
    )


def case_source_mix(
    spark: SparkSession,
    tables_dir: str,
    first_fy: int = 2024,
    lo: _dt.datetime = LOG_RANGE[0],
    hi: _dt.datetime = LOG_RANGE[1],
) -> DataFrame:
    """Cases opened from ``first_fy`` on, counted by recorded source or, when
    blank, by the source named in their action-request hints.

    A case contributes one row per hint (when its case date lies in [lo, hi))
    or one row without hints, so a case with two hints counts twice even when
    its source is recorded. Hints are pre-counted into one row per case (a
    count per label) before the join: hot cases collapse map-side, and the
    join reuses the count's partitioning on the case key."""
    t = Tables(spark, tables_dir)
    cases = t.caseinfo.filter(C.fiscal_range("adddttm", first_fy)).select(
        "apcasekey", "src", "casedttm"
    )
    hints = E.source_hint_label_counts(t.caselog)
    joined = cases.join(
        hints.withColumnRenamed("apcasekey", "hint_case"),
        (F.col("apcasekey") == F.col("hint_case")) & _in_range("casedttm", lo, hi),
        "left",
    )
    recorded = E.recorded_source()
    has_hints = F.coalesce(F.col("hint_rows"), F.lit(0)) > 0
    # Recorded source: one row weighted by the number of hints (at least 1).
    # Otherwise: one row per hint label that occurs, or '' once without hints.
    parts = F.when(
        recorded.isNotNull(),
        F.array(F.struct(recorded.alias("hint_label"), F.greatest(F.coalesce("hint_rows", F.lit(0)), F.lit(1)).alias("n"))),
    ).when(
        has_hints, F.filter(E.hint_label_rows(), lambda x: x["n"] > 0)
    ).otherwise(F.array(F.struct(F.lit("").alias("hint_label"), F.lit(1).cast("long").alias("n"))))
    rows = joined.select(F.explode(parts).alias("p")).select(
        F.col("p.hint_label").alias("label"), F.col("p.n").alias("weight")
    )
    label = F.col("label")
    weight = F.col("weight")
    per_spelling = rows.groupBy(T.fold(label).alias("label_key"), label.alias("src")).agg(
        F.sum(weight).alias("num_cases")
    )
    out = _smallest_spelling(per_spelling, ["label_key"], "src", "src", ["num_cases"])
    return out.select("src", "num_cases")


def hearing_outcomes(spark: SparkSession, tables_dir: str, name: str = E.HEARING_NAME) -> DataFrame:
    """Board hearing results per fiscal year of the case's opening and case
    type: hearing rows (repeats count) and distinct cases, with results
    grouped ignoring case and trailing spaces ('' and NULL results are
    reported as '(none)')."""
    t = Tables(spark, tables_dir)
    hearings = t.casehearing.filter(T.text_eq("name", name)).select(
        "casekey", F.when(T.is_blank("result"), F.lit("(NONE)")).otherwise(T.fold("result")).alias("result")
    )
    cases = t.caseinfo.select(
        "apcasekey", "apdesc", D.fiscal_year(F.to_date("adddttm")).cast("int").alias("fiscal_yr")
    )
    rows = hearings.join(cases, F.col("casekey") == F.col("apcasekey"))
    per_spelling = rows.groupBy("fiscal_yr", T.fold("apdesc").alias("type_key"), "result", "apdesc").agg(
        F.count(F.lit(1)).alias("hearings"), F.count_distinct("casekey").alias("cases")
    )
    out = _smallest_spelling(
        per_spelling, ["fiscal_yr", "type_key", "result"], "apdesc", "case_type", ["hearings", "cases"]
    )
    return out.select(
        "fiscal_yr",
        "case_type",
        F.when(F.col("result") == "(NONE)", F.lit("(none)")).otherwise(F.col("result")).alias("result"),
        "hearings",
        "cases",
    )


def case_resolution_time(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Days from opening to closure per fiscal year of opening and case type:
    cases, closed cases, those closed in compliance, and the mean and median
    days of the closed ones. The latest closure before the run time counts, as
    cases are reopened; closures keyed before the opening count as 0 days."""
    as_of = resolve_as_of(spark, as_of)
    t = Tables(spark, tables_dir)
    complied = F.max(T.text_eq("closereason", "Complied").cast("int"))
    closures = (
        t.caseoutcome.filter(F.col("closedttm") < D.ts_literal(as_of))
        .groupBy("casekey", "closedttm").agg(F.coalesce(complied, F.lit(0)).alias("complied"))
        .groupBy("casekey").agg(F.max(F.struct("closedttm", "complied")).alias("last"))
    )
    opened = F.to_date("adddttm")
    rows = t.caseinfo.join(closures, F.col("apcasekey") == F.col("casekey"), "left").select(
        D.fiscal_year(opened).cast("int").alias("fiscal_yr"), T.fold("apdesc").alias("type_key"), "apdesc",
        F.greatest(F.datediff(F.to_date("last.closedttm"), opened), F.lit(0)).alias("days"), F.col("last.complied").alias("complied"),
        F.col("last").isNotNull().alias("closed"),
    ).withColumn("days", F.when(F.col("closed"), F.col("days")))
    # Counts per day: a group has few distinct durations, however many cases.
    daily = rows.groupBy("fiscal_yr", "type_key", "days").agg(
        F.min("apdesc").alias("apdesc"), F.count("*").alias("n"), F.count_if("closed").alias("closed"), F.sum("complied").alias("complied")
    )
    group = Window.partitionBy("fiscal_yr", "type_key")
    rank = F.sum("closed").over(group.orderBy(F.col("days").asc_nulls_last()))
    ranked = daily.withColumns({"upto": rank, "all_closed": F.sum("closed").over(group)})
    reached = (F.col("closed") > 0) & (2 * F.col("upto") >= F.col("all_closed"))
    return ranked.groupBy("fiscal_yr", "type_key").agg(
        F.min("apdesc").alias("case_type"), F.sum("n").alias("num_cases"), F.sum("closed").alias("closed_cases"),
        F.coalesce(F.sum("complied"), F.lit(0)).alias("complied_cases"),
        F.try_divide(F.sum(F.col("days") * F.col("closed")), F.sum("closed")).cast("double").alias("avg_days"),
        F.min(F.when(reached, F.col("days"))).alias("median_days"),
    ).drop("type_key")
