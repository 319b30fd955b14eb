"""Building blocks of the permit reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import text as T

START_CODE = "Under Review"
END_CODE = "Contractor License"
CLOSED_MILESTONES = ("Expired", "Withdrawn", "Issue COC Complete", "Complete")

# Plan-review type codes and the category label each one is reported under.
REVIEW_TYPE_LABELS = {
    "C": "COMMERCIAL",
    "R1": "RESIDENTIAL 1/2",
    "R3": "RESIDENTIAL 3 OR MORE",
}


def appl_type(apno: str = "apno") -> Column:
    """Permit type: the first three characters of the permit number."""
    return T.left(apno, 3)


def work_type(apno: str = "apno", worktype: str = "worktype") -> Column:
    """Demolition permits report work type 'Demolition' whatever is stored."""
    return F.when(F.upper(appl_type(apno)) == "DEM", F.lit("Demolition")).otherwise(F.col(worktype))


def review_type(code: str = "planrevtypecd") -> Column:
    out = None
    for k, label in REVIEW_TYPE_LABELS.items():
        cond = T.fold(code) == F.lit(k)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.col(code))


def flag(issued: str, in_process: str) -> Column:
    """A permit flag from the issued report, else the in-process report, else 'N'."""
    return F.coalesce(F.col(issued), F.col(in_process), F.lit("N"))


def permit_classify(bldgappl: DataFrame) -> DataFrame:
    return bldgappl.select(
        "apbldgkey",
        "apno",
        appl_type().alias("appl_type"),
        work_type().alias("worktype"),
        review_type().alias("review_type"),
    )


def permit_flags(bldgappl: DataFrame) -> DataFrame:
    return bldgappl.select(
        "apbldgkey",
        flag("iss_permit_express", "proc_permit_express").alias("permit_exp"),
        flag("iss_private_provider", "proc_private_provider").alias("private_provider"),
    )


def address_parcel(bldgappl: DataFrame) -> DataFrame:
    """Per permit address, the greatest parcel id recorded on its permits."""
    return bldgappl.groupBy("addrkey").agg(F.max("prclid").alias("prclid"))


def milestone_interval(
    permits: DataFrame,
    statuslog: DataFrame,
    start_code: str = START_CODE,
    end_code: str = END_CODE,
    keep_all: bool = False,
) -> DataFrame:
    """Review interval of each issued permit, read from the status log once.

    rev_start_ts = earliest start entry; rev_end_ts = latest end entry
    strictly before issuance, else the earliest end entry at or after it.
    ``permits`` needs apbldgkey and issdttm; all of its columns are carried
    through (a permit is one row). Permits without both codes are dropped,
    or kept with NULL interval columns when ``keep_all``. Adds rev_start_ts,
    rev_end_ts and end_before_issue.

    One conditional aggregate replaces the pairwise self-join of the log, so
    the cost is linear in the log instead of quadratic per permit. The permit's
    own columns are grouped on as one struct: the aggregate then shuffles its
    partial results itself instead of relying on the join's partitioning, which
    leaves adaptive execution free to split a permit with very many entries.
    """
    start_key, end_key = T.fold_literal(start_code), T.fold_literal(end_code)
    log = statuslog.filter(F.col("statusdttm").isNotNull()).select(
        F.col("apbldgkey").alias("_k"), T.fold("code").alias("_code"), "statusdttm"
    ).filter(F.col("_code").isin(start_key, end_key))
    issued = permits.filter(F.col("issdttm").isNotNull())
    rows = issued.join(log, F.col("apbldgkey") == F.col("_k"))
    ts = F.col("statusdttm")
    is_end = F.col("_code") == end_key
    agg = rows.groupBy(F.struct(*issued.columns).alias("_permit")).agg(
        F.min(F.when(F.col("_code") == start_key, ts)).alias("rev_start_ts"),
        F.max(F.when(is_end & (ts < F.col("issdttm")), ts)).alias("_end_before"),
        F.min(F.when(is_end & (ts >= F.col("issdttm")), ts)).alias("_end_after"),
    ).select("_permit.*", "rev_start_ts", "_end_before", "_end_after")
    valid = F.col("rev_start_ts").isNotNull() & (
        F.col("_end_before").isNotNull() | F.col("_end_after").isNotNull()
    )
    found = agg.filter(valid).select(
        *issued.columns,
        "rev_start_ts",
        F.coalesce("_end_before", "_end_after").alias("rev_end_ts"),
        F.col("_end_before").isNotNull().alias("end_before_issue"),
    )
    if not keep_all:
        return found
    # An outer join with the log itself couldn't be split, so permits without
    # an interval are added once each of the others is a single row.
    return issued.join(found.select("apbldgkey", "rev_start_ts", "rev_end_ts", "end_before_issue"), "apbldgkey", "left")


def open_reviews(bldgreview: DataFrame) -> DataFrame:
    """Unfinished relevant reviews with a due time (repeats kept)."""
    return bldgreview.filter(
        F.col("compdttm").isNull() & F.col("suspdt").isNotNull() & T.text_eq("relevantreview", "Y")
    )
