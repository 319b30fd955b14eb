"""Calendar attributes and fiscal-period selection.

The calendar is computed from the date itself rather than joined from a
calendar table: the attributes are pure functions of the date, so no join
(and no shuffle) is needed, and the period filter becomes a range predicate on
the raw timestamp that Parquet can use to skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.functions.text import col


def with_calendar(df: DataFrame, ts: str, prefix: str = "", fiscal: bool = True) -> DataFrame:
    """Add d, cal_yr, month, month_name, day_name (and fiscal_yr, fiscal_month)
    of the date of timestamp column ``ts``."""
    d = F.to_date(F.col(ts))
    out = df.withColumn(prefix + "d", d)
    dc = F.col(prefix + "d")
    cols = {
        prefix + "cal_yr": F.year(dc),
        prefix + "month": F.month(dc),
        prefix + "month_name": D.month_name(dc),
        prefix + "day_name": D.day_name(dc),
    }
    if fiscal:
        cols[prefix + "fiscal_yr"] = D.fiscal_year(dc)
        cols[prefix + "fiscal_month"] = D.fiscal_month(dc)
    return out.withColumns(cols)


def fiscal_range(ts: Column | str, first_fy: int | None = None, last_fy: int | None = None) -> Column:
    """Predicate: the date of ``ts`` falls in fiscal years first_fy..last_fy
    (inclusive; None = unbounded). Written on the raw timestamp so that it is
    pushed to the Parquet scan."""
    ts = col(ts)
    cond = F.lit(True)
    if first_fy is not None:
        cond = cond & (ts >= D.ts_literal(D.fiscal_year_start(first_fy)))
    if last_fy is not None:
        cond = cond & (ts < D.ts_literal(D.fiscal_year_start(last_fy + 1)))
    return cond


def fiscal_period_cases(caseinfo: DataFrame, first_fy: int | None = 2020, last_fy: int | None = None) -> DataFrame:
    """Cases with civil and fiscal calendar attributes of their opening date,
    restricted to a fiscal-year range."""
    cases = caseinfo.select("apcasekey", "adddttm").filter(fiscal_range("adddttm", first_fy, last_fy))
    return with_calendar(cases, "adddttm").select(
        "apcasekey",
        "d",
        F.col("cal_yr").cast("int").alias("cal_yr"),
        F.col("month").cast("int").alias("month"),
        "month_name",
        "day_name",
        F.col("fiscal_yr").cast("int").alias("fiscal_yr"),
        F.col("fiscal_month").cast("int").alias("fiscal_month"),
    )
