"""Analyses of enforcement cases across time, place and violations: repeat
violations, waiting for hearings, outbreaks, subtotals, codes found together and
the record of each parcel."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.functions import text as T
from civicflow.operators import calendar as C
from civicflow.operators import enforcement as E
from civicflow.operators import outbreaks as O
from civicflow.operators import permits as P
from civicflow.operators import sequences as S
from civicflow.session import materialize, resolve_as_of
from civicflow.sources.tables import Tables


def repeat_violations(spark: SparkSession, tables_dir: str, years: int = 5) -> DataFrame:
    """Cases with a failed code that an earlier case at the same address had
    within ``years`` calendar years: how many such cases, the latest of them and
    the days since. Counted with running totals per address and code (see
    ``sequences``), so a busy address never forms pairs of cases."""
    t = Tables(spark, tables_dir)
    codes = t.casefailed.filter("failedcode is not null").select(F.col("casekey").alias("apcasekey"), "failedcode").distinct()
    found = t.caseinfo.select("apcasekey", "addrkey", "adddttm").join(codes, "apcasekey").select(
        F.struct("addrkey", "failedcode").alias("place"), "apcasekey", "adddttm",
        F.struct("apcasekey", "failedcode", "adddttm").alias("finding"),
    )
    before = S.trailing_count_and_last(
        found, found, key="place", event_ts="adddttm", event_tag="apcasekey", probe_id="finding", probe_ts="adddttm",
        lookback_years=years, include_probe_time=False, keep_zero=False,
    )
    return before.select(
        "finding.apcasekey",
        "finding.failedcode",
        "place.addrkey",
        F.col("n_events").alias("prior_cases"),
        F.col("last_tag").alias("last_prior_apcasekey"),
        D.day_diff("last_ts", "finding.adddttm").alias("days_since"),
    )


def hearing_waiting_time(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Kaplan-Meier estimate, per case type, of the share of cases still without
    a board hearing after so many days. Cases that wait at the run time count
    for as long as they have waited."""
    as_of = resolve_as_of(spark, as_of)
    now = D.ts_literal(as_of)
    t = Tables(spark, tables_dir)
    heard = t.caseoutcome.filter(F.col("hearingdttm") < now).groupBy("casekey").agg(F.min("hearingdttm").alias("heard"))
    cases = t.caseinfo.filter(F.col("adddttm") < now).select("apcasekey", "apdesc", "adddttm")
    days = F.greatest(D.day_diff("adddttm", F.coalesce("heard", now)), F.lit(0))
    per_day = (
        cases.join(heard, F.col("apcasekey") == F.col("casekey"), "left")
        .groupBy(T.fold("apdesc").alias("type_key"), days.alias("days"))
        .agg(F.count(F.lit(1)).alias("ended"), F.count("heard").alias("hearings"), F.min("apdesc").alias("spelling"))
    )
    # No more rows per type than there are days, however many cases.
    types = Window.partitionBy("type_key")
    curve = per_day.withColumns({
        "case_type": F.min("spelling").over(types),
        "at_risk": F.sum("ended").over(types.orderBy(F.desc("days"))),
    })
    share = F.product(1 - F.col("hearings") / F.col("at_risk")).over(types.orderBy("days"))
    return curve.withColumn("share_waiting", share).filter("hearings > 0").select(
        "case_type", "days", "at_risk", "hearings", "share_waiting"
    )


def case_outbreaks(
    spark: SparkSession, tables_dir: str, distance: int = 100, days: int = 7, min_cases: int = 3
) -> DataFrame:
    """Cases that belong to a wave: at least ``min_cases`` connected by steps of
    at most ``distance`` metres and ``days`` days."""
    cases = Tables(spark, tables_dir).caseinfo.select(
        F.col("apcasekey").alias("id"), F.col("centlat").alias("lat"), F.col("centlon").alias("lon"), F.col("adddttm").alias("ts")
    )
    return O.clusters(cases, distance, days, min_cases).select(
        F.col("id").alias("apcasekey"),
        F.col("cluster").alias("outbreak_id"),
        F.col("size").alias("outbreak_cases"),
        F.col("first").alias("first_opened"),
        F.col("last").alias("last_opened"),
    )


def case_volume_subtotals(
    spark: SparkSession, tables_dir: str, first_fy: int = 2020, excluded_type: str = E.EXCLUDED_CASE_TYPE
) -> DataFrame:
    """Cases by fiscal year, case type and violation group with subtotals at
    every level; NULL stands for a level left open. A case in several groups
    counts in each, but once where the group is open: those subtotals come from
    the cases themselves, so nothing is counted distinctly."""
    t = Tables(spark, tables_dir)
    cases = E.typed_cases(t.caseinfo, excluded_type).select(
        "apcasekey", "apdesc", T.fold("apdesc").alias("type_key"), D.fiscal_year(F.to_date("adddttm")).alias("fiscal_yr")
    ).filter(F.col("fiscal_yr") >= first_fy)
    section = T.section_group("codesection")
    groups = t.casefailed.groupBy("casekey", T.fold(section).alias("group_key")).agg(F.min(section).alias("grp"))
    in_groups = cases.join(groups, F.col("apcasekey") == F.col("casekey"), "left").withColumns(
        {"group_key": F.coalesce("group_key", F.lit("OTHER")), "grp": F.coalesce("grp", F.lit("OTHER"))}
    )
    # Few rows from here on: one for each year, type and group.
    counted = [F.sum("n").alias("num_cases"), F.min("apdesc").alias("apdesc")]
    base = in_groups.groupBy("fiscal_yr", "type_key", "group_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("apdesc").alias("apdesc"), F.min("grp").alias("grp")
    )
    by_group = base.cube("fiscal_yr", "type_key", "group_key").agg(*counted, F.min("grp").alias("grp"), F.grouping("group_key").alias("open"))
    whole = cases.groupBy("fiscal_yr", "type_key").agg(F.count(F.lit(1)).alias("n"), F.min("apdesc").alias("apdesc"))
    without = whole.cube("fiscal_yr", "type_key").agg(*counted)
    nothing = F.lit(None).cast("string")
    rows = by_group.filter("open = 0").drop("open").unionByName(
        without.filter("num_cases is not null").withColumns({"group_key": nothing, "grp": nothing})
    )
    label = lambda key, spelling: F.when(F.col(key).isNotNull(), F.min(spelling).over(Window.partitionBy(key)))
    return rows.select(
        "fiscal_yr", label("type_key", "apdesc").alias("case_type"), label("group_key", "grp").alias("code_viol_grp"), "num_cases"
    )


def violation_combinations(spark: SparkSession, tables_dir: str, min_cases: int = 5, one_in: int = 200) -> DataFrame:
    """Sets of two or more failed codes that at least ``min_cases`` cases and one
    in ``one_in`` of those with codes have in full, with their lift over chance.
    The frequent sets are grown from shared prefixes (FP-growth)."""
    codes = materialize(
        Tables(spark, tables_dir).casefailed.filter("failedcode is not null").select("casekey", "failedcode").distinct(), "codes"
    )
    cases = codes.select("casekey").distinct().count()
    least = max(min_cases, -(-cases // one_in))
    shares = codes.groupBy("failedcode").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    # Rare codes can't be in a frequent set.
    baskets = codes.join(shares, "failedcode", "left_semi").groupBy("casekey").agg(F.collect_list("failedcode").alias("items"))
    baskets = materialize(baskets.filter(F.size("items") > 1), "codes")
    count = baskets.count()
    if not count:
        return spark.createDataFrame([], "codes string, num_codes int, num_cases bigint, lift double")
    # A little lower than wanted, so that rounding loses nothing.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / count)).fit(baskets)
    sets = model.freqItemsets.filter((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("num_cases")
    )
    chance = sets.select("items", "num_cases", F.explode("items").alias("failedcode")).join(shares, "failedcode").groupBy(
        "items", "num_cases"
    ).agg(F.product(F.col("n") / cases).alias("chance"))
    return chance.select(
        F.array_join("items", " + ").alias("codes"),
        F.size("items").alias("num_codes"),
        "num_cases",
        (F.col("num_cases") / cases / F.col("chance")).alias("lift"),
    )


def property_profile(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """One record per parcel: assessed value, addresses, permits, enforcement
    cases, violations and hearings. Records of addresses without a parcel are
    summed under a NULL parcel.

    Everything is summed per address first and meets its parcel after that, so
    neither a busy address nor the missing parcel is a hot key of a join."""
    now = D.ts_literal(resolve_as_of(spark, as_of))
    t = Tables(spark, tables_dir)
    closed = t.caseoutcome.filter(F.col("closedttm") < now).select(F.col("casekey").alias("apcasekey"), F.lit(1).alias("closed")).distinct()
    heard = E.hearing_cases(t.casehearing).select(F.col("casekey").alias("apcasekey"), F.lit(1).alias("heard"))
    cases = t.caseinfo.select("apcasekey", "addrkey", "adddttm")
    per_case = cases.join(closed, "apcasekey", "left").join(heard, "apcasekey", "left")
    by_address = per_case.groupBy("addrkey").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count(F.when(F.col("closed").isNull(), 1)).alias("open_cases"),
        F.count("heard").alias("hearing_cases"),
        F.max("adddttm").alias("last_case"),
    )
    permits = t.bldgappl.groupBy("addrkey").agg(F.max("prclid").alias("prclid"), F.count(F.lit(1)).alias("permits"))
    addresses = permits.join(by_address, "addrkey", "full")
    codes = t.casefailed.filter("failedcode is not null").select(F.col("casekey").alias("apcasekey"), "failedcode").distinct()
    failed = (
        cases.join(codes, "apcasekey").select("addrkey", "failedcode").distinct()
        .join(P.address_parcel(t.bldgappl), "addrkey", "left")
        .select("prclid", "failedcode").distinct()
        .groupBy("prclid").agg(F.count(F.lit(1)).alias("failed_codes"))
    )
    market = F.max(F.when(~F.isnan("total_mkt"), F.col("total_mkt"))).alias("market_value")
    sums = ["addresses", "permits", "cases", "open_cases", "failed_codes", "hearing_cases"]
    parts = [
        t.parcelroll.groupBy("prclid").agg(market),
        addresses.groupBy("prclid").agg(
            F.count(F.lit(1)).alias("addresses"), F.max("last_case").alias("last_case"),
            *[F.sum(c).alias(c) for c in ("permits", "cases", "open_cases", "hearing_cases")],
        ),
        failed,
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.groupBy("prclid").agg(
        F.max("market_value").alias("market_value"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums],
        F.max("last_case").alias("last_case"),
    )
