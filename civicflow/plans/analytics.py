"""Operational analytics over the enforcement and permit records: audits,
rankings, rolling intake, spatial-temporal context and approximate
dashboards."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.functions import text as T
from civicflow.operators import calendar as C
from civicflow.operators import enforcement as E
from civicflow.operators import graph as G
from civicflow.operators import permits as P
from civicflow.operators import sequences as S
from civicflow.session import materialize, resolve_as_of
from civicflow.sources import census as CS
from civicflow.sources.tables import Tables

#: Grid cells per degree for the hot-spot map, about 550 m from north to south.
CELLS_PER_DEGREE = 200

#: Start of a log note: date, time and the id of the writer.
NOTE_STAMP = r"^([0-9]{2})/([0-9]{2})/((?!0000)[0-9]{4}) (?:[01][0-9]|2[0-3]):[0-5][0-9] ([A-Za-z0-9]+):"

AUDITED_TABLES = [
    "caseinfo", "caseinsp", "casehearing", "caselog", "casefailed", "bldgappl",
    "bldgstatuslog", "bldgreview", "bldgcond", "tlattach", "staff", "census_payloads",
]


def duplicate_row_audit(spark: SparkSession, tables_dir: str, tables: Sequence[str] = AUDITED_TABLES) -> DataFrame:
    """Rows, distinct rows (all columns, NULLs equal) and exact repeats per
    table. Each table is one aggregate on all of its columns; map-side
    partial aggregation removes repeats before the shuffle."""
    t = Tables(spark, tables_dir)
    parts = []
    for name in tables:
        df = getattr(t, name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def chronic_addresses(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` addresses with the most cases (ties to the smaller addrkey),
    with their spread over fiscal years and first and last opening."""
    t = Tables(spark, tables_dir)
    cases = t.caseinfo.select("addrkey", "apcasekey", "adddttm", D.fiscal_year(F.to_date("adddttm")).alias("fy"))
    # apcasekey is the table's unique key, so counting rows counts distinct
    # cases without a distinct-aggregate shuffle.
    per_year = cases.groupBy("addrkey", "fy").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("adddttm").alias("first_opened"),
        F.max("adddttm").alias("last_opened"),
    )
    per_addr = per_year.groupBy("addrkey").agg(
        F.sum("n").cast("long").alias("num_cases"),
        F.count(F.lit(1)).alias("num_fiscal_years"),
        F.min("first_opened").alias("first_opened"),
        F.max("last_opened").alias("last_opened"),
    )
    # Per-partition top-k, then a merge of k rows per partition.
    top = per_addr.orderBy(F.desc("num_cases"), F.asc("addrkey")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("num_cases"), F.asc("addrkey")))
    return top.select(
        rank.cast("int").alias("rank"), "addrkey", "num_cases", "num_fiscal_years", "first_opened", "last_opened"
    )


def daily_case_intake_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per calendar date, every date from the first to the last,
    with trailing 7-day and 28-day totals.

    The daily series has one row per date of the span, so its size is bounded
    by the calendar, not by the number of cases; the trailing windows run
    over that series."""
    t = Tables(spark, tables_dir)
    daily = t.caseinfo.groupBy(F.to_date("adddttm").alias("d")).agg(F.count(F.lit(1)).alias("new_cases"))
    span = daily.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    dates = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    series = dates.join(daily, "d", "left").select("d", F.coalesce("new_cases", F.lit(0)).alias("new_cases"))
    w = Window.orderBy("d")
    return series.select(
        "d",
        "new_cases",
        F.sum("new_cases").over(w.rowsBetween(-6, 0)).cast("long").alias("cases_7d"),
        F.sum("new_cases").over(w.rowsBetween(-27, 0)).cast("long").alias("cases_28d"),
    )


def uninspected_case_backlog(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Typed cases opened by the run time with no inspection completed before
    it, and their age in days."""
    as_of = resolve_as_of(spark, as_of)
    t = Tables(spark, tables_dir)
    cases = E.typed_cases(t.caseinfo.filter(F.col("adddttm") <= D.ts_literal(as_of)))
    done = t.caseinsp.filter(F.col("compdttm") < D.ts_literal(as_of)).select("apcasekey").distinct()
    open_cases = cases.join(done, "apcasekey", "left_anti")
    return open_cases.select(
        "apcasekey",
        "apno",
        F.col("apdesc").alias("case_type"),
        "adddttm",
        F.datediff(D.date_literal(as_of.date()), F.to_date("adddttm")).alias("age_days"),
    )


def inspections_completed_monthly(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Every inspection completed before the run time, per month and case
    type, with the number of distinct cases inspected. Inspections are
    pre-counted per case and month before meeting the case table."""
    as_of = resolve_as_of(spark, as_of)
    t = Tables(spark, tables_dir)
    per_case = (
        t.caseinsp.filter(F.col("compdttm") < D.ts_literal(as_of))
        .groupBy(
            "apcasekey",
            F.year("compdttm").cast("int").alias("cal_yr"),
            F.month("compdttm").cast("int").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = per_case.join(t.caseinfo.select("apcasekey", "apdesc"), "apcasekey")
    return rows.groupBy("cal_yr", "month", F.col("apdesc").alias("case_type")).agg(
        F.sum("n").cast("long").alias("inspections"), F.count(F.lit(1)).alias("cases")
    )


def hearing_rate_by_violation_group(
    spark: SparkSession, tables_dir: str, first_fy: int = 2020
) -> DataFrame:
    """Share of typed cases from ``first_fy`` on reaching a board hearing,
    per violation group."""
    t = Tables(spark, tables_dir)
    cases = E.typed_cases(t.caseinfo.filter(C.fiscal_range("adddttm", first_fy))).select("apcasekey")
    groups = t.casefailed.select("casekey", T.section_group("codesection").alias("code_viol_grp")).distinct()
    hear = E.hearing_cases(t.casehearing).select(F.col("casekey").alias("hkey"))
    rows = (
        cases.join(groups, F.col("apcasekey") == F.col("casekey"), "left")
        .select("apcasekey", F.coalesce("code_viol_grp", F.lit("OTHER")).alias("code_viol_grp"))
        .distinct()
        .join(hear, F.col("apcasekey") == F.col("hkey"), "left")
    )
    out = rows.groupBy("code_viol_grp").agg(
        F.count(F.lit(1)).alias("num_cases"), F.count("hkey").alias("hearing_cases")
    )
    return out.withColumn("hearing_rate", F.col("hearing_cases") / F.col("num_cases"))


DEFAULT_PHRASES = ("water heater", "mold")


def case_log_keyword_search(
    spark: SparkSession, tables_dir: str, phrases: Sequence[str] = DEFAULT_PHRASES
) -> DataFrame:
    """Cases whose log comments contain any of ``phrases`` (ignoring letter
    case), with the number of matching log rows per phrase.

    The phrase list is a literal array: each row emits only the phrases it
    matches, and the per-(case, phrase) counts are combined map-side, so busy
    cases do not concentrate raw rows in one task."""
    t = Tables(spark, tables_dir)
    text = F.lower(F.col("comments"))
    # One CASE per phrase over the lower-cased comment (computed once per row
    # by common-subexpression elimination); non-matches drop out.
    matched = F.array_compact(F.array(*[F.when(text.contains(p.lower()), F.lit(p)) for p in phrases]))
    hits = t.caselog.filter(F.col("comments").isNotNull()).select("apcasekey", matched.alias("m"))
    return (
        hits.filter(F.size("m") > 0)
        .select("apcasekey", F.explode("m").alias("phrase"))
        .groupBy("apcasekey", "phrase")
        .agg(F.count(F.lit(1)).alias("matching_rows"))
    )


def cases_at_permitted_addresses(spark: SparkSession, tables_dir: str, lookback_days: int = 365) -> DataFrame:
    """Per case: permits applied for at the same address in the ``lookback_days``
    x 24 hours up to its opening (inclusive), and the latest of them.

    Computed with running counts over the merged time-ordered stream of
    permits and cases per address (see ``sequences``), so even the busiest
    address never produces case-permit pairs."""
    t = Tables(spark, tables_dir)
    cases = t.caseinfo.select("apcasekey", "addrkey", "adddttm")
    permits = t.bldgappl.select("addrkey", "apdttm", "apno")
    counts = S.trailing_count_and_last(
        permits, cases, key="addrkey", event_ts="apdttm", event_tag="apno",
        probe_id="apcasekey", probe_ts="adddttm", lookback_seconds=lookback_days * 86400,
    )
    # Every case is a probe (its key and time are never NULL), so the counts
    # already hold one row per case; no join back to the case table.
    return counts.select(
        "apcasekey",
        "addrkey",
        F.col("n_events").alias("permits_before"),
        F.col("last_tag").alias("last_permit_apno"),
    )


def linked_property_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of addresses linked through shared parcel ids on permits."""
    t = Tables(spark, tables_dir)
    return G.linked_property_groups(t.caseinfo, t.bldgappl)


# Sketch sizes (log2 of the number of HLL registers) chosen so that each
# stated relative error bound is at least 4 standard errors (1.04 / sqrt(K)):
# 3% at 2^15 (0.57%), 5% at 2^13 (1.15%), 2% at 2^16 (0.41%). Small groups
# stay in the sketch's exact coupon mode.
HLL_LGK_3PCT = 15
HLL_LGK_5PCT = 13
HLL_LGK_2PCT = 16


def _hll(col: str, lgk: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lgk)).cast("double")


def approx_distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct addresses with cases per fiscal year and case
    type (HLL sketch, exact for small groups), with the exact case count."""
    t = Tables(spark, tables_dir)
    return t.caseinfo.groupBy(
        D.fiscal_year(F.to_date("adddttm")).cast("int").alias("fiscal_yr"), F.col("apdesc").alias("case_type")
    ).agg(F.count(F.lit(1)).alias("num_cases"), _hll("addrkey", HLL_LGK_3PCT).alias("est_addresses"))


def approx_distinct_cases_monthly(spark: SparkSession, tables_dir: str, first_fy: int = 2020) -> DataFrame:
    """Approximate distinct cases by month, case type and violation group
    (the groups of the monthly violation report) from mergeable HLL sketches."""
    t = Tables(spark, tables_dir)
    cases = E.typed_cases(t.caseinfo.filter(C.fiscal_range("adddttm", first_fy))).select(
        "apcasekey", "apno", "apdesc", F.to_date("adddttm").alias("d")
    )
    groups = t.casefailed.select("casekey", T.section_group("codesection").alias("code_viol_grp")).distinct()
    rows = cases.join(groups, F.col("apcasekey") == F.col("casekey"), "left").withColumn(
        "code_viol_grp", F.coalesce("code_viol_grp", F.lit("OTHER"))
    )
    keys = [
        F.year("d").cast("int").alias("cal_yr"),
        F.month("d").cast("int").alias("month"),
        T.fold("apdesc").alias("type_key"),
        F.col("code_viol_grp"),
    ]
    # Sketches per stored spelling (hash-friendly keys), merged per group.
    per_spelling = rows.groupBy(*keys, "apdesc").agg(F.hll_sketch_agg("apno", HLL_LGK_5PCT).alias("sk"))
    out = per_spelling.groupBy("cal_yr", "month", "type_key", "code_viol_grp").agg(
        F.min("apdesc").alias("case_type"),
        F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double").alias("num_cases_est"),
    )
    return out.select("cal_yr", "month", "case_type", "code_viol_grp", "num_cases_est")


def approx_top_failed_codes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Approximate top ``k`` failed codes per fiscal year by distinct cases.

    Distinct cases per (year, code) come from HLL sketches built map-side, so
    the shuffle carries one sketch per group and task instead of every
    (case, code) pair. Ranking runs over the small per-year code lists."""
    t = Tables(spark, tables_dir)
    cases = t.caseinfo.select("apcasekey", D.fiscal_year(F.to_date("adddttm")).cast("int").alias("fiscal_yr"))
    codes = t.casefailed.filter(F.col("failedcode").isNotNull()).select("casekey", "failedcode")
    rows = codes.join(cases, F.col("casekey") == F.col("apcasekey"))
    est = rows.groupBy("fiscal_yr", "failedcode").agg(_hll("apcasekey", HLL_LGK_2PCT).alias("est_cases"))
    rank = F.row_number().over(Window.partitionBy("fiscal_yr").orderBy(F.desc("est_cases"), F.asc("failedcode")))
    return est.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select(
        "fiscal_yr", "rank", "failedcode", "est_cases"
    )


QUANTILE_ACCURACY = 10000  # rank error at most n / 10000


def inspection_lag_quantiles(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of days to first inspection per
    fiscal year and case type (negative lags kept)."""
    as_of = resolve_as_of(spark, as_of)
    t = Tables(spark, tables_dir)
    first = E.first_inspection(t.caseinsp, as_of)
    rows = t.caseinfo.select("apcasekey", "apdesc", "adddttm").join(first, "apcasekey")
    lag = E.inspection_lag("first_inspection_date", "adddttm", clamp=False)
    out = rows.groupBy(
        D.fiscal_year(F.to_date("adddttm")).cast("int").alias("fiscal_yr"), F.col("apdesc").alias("case_type")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(lag, [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return out.select(
        "fiscal_yr", "case_type", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


def issuance_turnaround_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of Monday-Friday working days
    from application to issuance, per permit type and fiscal year of issue."""
    t = Tables(spark, tables_dir)
    rows = t.bldgappl.filter(
        F.col("issdttm").isNotNull() & (F.to_date("issdttm") >= F.to_date("apdttm"))
    ).select(
        P.appl_type().alias("appl_type"),
        D.fiscal_year(F.to_date("issdttm")).cast("int").alias("fiscal_yr"),
        D.business_days("apdttm", "issdttm").alias("bd"),
    )
    out = rows.groupBy("appl_type", "fiscal_yr").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("bd", [0.5, 0.9], QUANTILE_ACCURACY).alias("q")
    )
    return out.select(
        "appl_type", "fiscal_yr", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


def inspection_followup_gaps(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None, within_days: int = 30
) -> DataFrame:
    """Follow-up rhythm of inspections: per case type, the gaps in days
    between consecutive distinct completed inspections of a case (before the
    run time): how many, their mean and maximum, and how many fall within
    ``within_days``. Successors within a chronic case with very many inspections
    are found per day and stitched across days, so it is spread over tasks."""
    as_of = resolve_as_of(spark, as_of)
    t = Tables(spark, tables_dir)
    done = (
        t.caseinsp.filter(F.col("compdttm") < D.ts_literal(as_of))
        .select("apcasekey", "compdttm")
        .distinct()
    )
    gaps = S.next_time(done, "apcasekey", "compdttm", "next_dttm").filter(F.col("next_dttm").isNotNull())
    days = D.seconds_between("compdttm", "next_dttm") / F.lit(86400.0)
    rows = gaps.select("apcasekey", days.alias("gap")).join(t.caseinfo.select("apcasekey", "apdesc"), "apcasekey")
    per_spelling = rows.groupBy(T.fold("apdesc").alias("type_key"), "apdesc").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.sum("gap").alias("gap_sum"),
        F.max("gap").alias("max_gap_days"),
        F.count(F.when(F.col("gap") <= within_days, 1)).alias("within"),
    )
    out = per_spelling.groupBy("type_key").agg(
        F.min("apdesc").alias("case_type"),
        F.sum("gaps").cast("long").alias("gaps"),
        F.sum("gap_sum").alias("gap_sum"),
        F.max("max_gap_days").alias("max_gap_days"),
        F.sum("within").cast("long").alias(f"within_{within_days}_days"),
    )
    return out.select(
        "case_type",
        "gaps",
        (F.col("gap_sum") / F.col("gaps")).alias("mean_gap_days"),
        "max_gap_days",
        f"within_{within_days}_days",
    )


def case_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells where cases cluster more than chance explains, for sending
    inspectors there: the Getis-Ord Gi* score of each cell with a case.

    Cases are counted per cell first. Each cell then gives its count to the
    nine cells around it, so the neighbourhood sums need no join. The score is
    NULL where it is undefined: a single cell, equal counts everywhere, or a
    neighbourhood of all cells."""
    located = Tables(spark, tables_dir).caseinfo.filter(
        F.col("centlat").between(-90, 90) & F.col("centlon").between(-180, 180)
    )
    cells = materialize(
        located.groupBy(
            F.floor(F.col("centlat") * CELLS_PER_DEGREE).alias("cell_y"),
            F.floor(F.col("centlon") * CELLS_PER_DEGREE).alias("cell_x"),
        ).agg(F.count(F.lit(1)).alias("x")),
        "hotspots",
    )
    n, total, squares = cells.agg(F.count("x"), F.sum("x"), F.sum(F.col("x") * F.col("x"))).first()
    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    own = (F.col("step.dy") == 0) & (F.col("step.dx") == 0)
    around = (
        cells.withColumn("step", F.explode(steps))
        .groupBy((F.col("cell_y") + F.col("step.dy")).alias("cell_y"), (F.col("cell_x") + F.col("step.dx")).alias("cell_x"))
        .agg(F.sum(F.when(own, F.col("x"))).alias("num_cases"), F.sum("x").alias("neighbourhood_cases"), F.count("x").alias("w"))
        .filter(F.col("num_cases").isNotNull())
    )
    score = F.lit(None).cast("double")
    if n > 1:
        w = F.col("w").cast("double")
        deviation = (n * squares - total * total) ** 0.5 / n
        score = F.try_divide(
            F.col("neighbourhood_cases") - F.lit(total / n) * w, F.lit(deviation) * F.sqrt((F.lit(float(n)) * w - w * w) / F.lit(n - 1.0))
        )
    return around.withColumn("z_score", score).select(
        "cell_y", "cell_x", "num_cases", "neighbourhood_cases", "z_score",
        F.coalesce(F.col("z_score") >= 1.96, F.lit(False)).alias("hotspot"),
    )


def case_rate_by_block_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per 1,000 residents of each census block group and fiscal year.

    A case belongs to the block group of the parcel at its address; cases
    without one are reported under NULL. Cases are counted per address before
    any join, so a busy address is one row. The population is that of the
    latest accepted census response with the block group."""
    t = Tables(spark, tables_dir)
    cases = t.caseinfo.groupBy("addrkey", D.fiscal_year(F.to_date("adddttm")).cast("int").alias("fiscal_yr")).agg(
        F.count(F.lit(1)).alias("n")
    )
    block_groups = t.parcelroll.groupBy("prclid").agg(F.min("geo_id").alias("geo_id"))
    per_group = (
        cases.join(P.address_parcel(t.bldgappl), "addrkey", "left")
        .join(block_groups, "prclid", "left")
        .groupBy("fiscal_yr", "geo_id")
        .agg(F.sum("n").alias("num_cases"))
    )
    residents = F.when(F.col("B01001_001E").rlike(r"^[0-9]+\z"), F.col("B01001_001E").try_cast("bigint"))
    # NULL is the smallest value, so a number of the latest response wins.
    population = (
        CS.accepted_rows(t.census_payloads)
        .groupBy(F.col("GEO_ID").alias("geo_id"))
        .agg(F.max(F.struct("payload_id", residents.alias("population"))).alias("latest"))
        .select("geo_id", "latest.population")
    )
    return per_group.join(population, "geo_id", "left").select(
        "fiscal_yr", "geo_id", "num_cases", "population",
        F.try_divide(F.lit(1000.0) * F.col("num_cases"), F.col("population")).alias("cases_per_1000"),
    )


def log_notes_by_staff_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-log notes and cases written on per staff member and month, from
    the stamp that opens a note. Notes without a valid stamp are left out; a
    writer missing from the staff directory has a NULL name."""
    t = Tables(spark, tables_dir)
    part = [F.regexp_extract("comments", NOTE_STAMP, k) for k in range(1, 5)]
    notes = t.caselog.filter(F.col("comments").rlike(NOTE_STAMP)).select(
        "apcasekey", F.upper(part[3]).alias("writer"), F.concat_ws("-", part[2], part[0], part[1]).try_cast("date").alias("day")
    )
    per_case = notes.filter(F.col("day").isNotNull()).groupBy(
        "writer", F.year("day").alias("cal_yr"), F.month("day").alias("month"), "apcasekey"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_month = per_case.groupBy("writer", "cal_yr", "month").agg(
        F.sum("n").alias("notes"), F.count("apcasekey").alias("cases")
    )
    names = t.staff.groupBy(T.fold("empid").alias("writer")).agg(F.min("fullname").alias("fullname"))
    return per_month.join(names, "writer", "left").select("writer", "fullname", "cal_yr", "month", "notes", "cases")
