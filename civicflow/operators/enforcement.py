"""Building blocks of the code-enforcement reports.

All of them reduce a child table to at most one row per case (or per case and
code) *before* it meets the case table, so joins stay one-to-one or
one-to-few and skewed child keys (a chronic case with a tenth of all log rows)
are collapsed by map-side partial aggregation instead of being shuffled raw.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.functions import text as T

HEARING_NAME = "Code Enforcement Board Hearing"
EXCLUDED_HEARING_RESULT = "ICBH"
EXCLUDED_CASE_TYPE = "Business Tax Receipt"
RESIDENTIAL_KEYWORDS = ("Family", "Residential")


def first_inspection(caseinsp: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Earliest completed inspection per case strictly before ``as_of``.

    Columns: apcasekey, first_inspection_date. Cases with no such inspection
    are absent. One partial+final aggregate on apcasekey.
    """
    return (
        caseinsp.filter(F.col("compdttm") < D.ts_literal(as_of))
        .groupBy("apcasekey")
        .agg(F.min("compdttm").alias("first_inspection_date"))
    )


def inspection_lag(first: str, opened: str, clamp: bool) -> "F.Column":
    """Days from the opening date to the first inspection date (midnights
    crossed). Clamped lags count an inspection before opening as 0 days; a
    missing inspection stays NULL either way."""
    lag = D.day_diff(F.col(opened), F.col(first))
    if clamp:
        lag = F.when(lag < 0, F.lit(0)).otherwise(lag)
    return lag


def hearing_cases(
    casehearing: DataFrame,
    name: str = HEARING_NAME,
    excluded_result: str = EXCLUDED_HEARING_RESULT,
) -> DataFrame:
    """Cases with at least one hearing of kind ``name`` whose result is known
    and is not ``excluded_result`` (both compared ignoring case and trailing
    spaces). Columns: casekey, hearing_rows (qualifying rows, repeats counted)."""
    return (
        casehearing.filter(
            T.text_eq("name", name)
            & F.col("result").isNotNull()
            & T.text_ne("result", excluded_result)
        )
        .groupBy("casekey")
        .agg(F.count(F.lit(1)).alias("hearing_rows"))
    )


def typed_cases(caseinfo: DataFrame, excluded_type: str = EXCLUDED_CASE_TYPE) -> DataFrame:
    """Cases with a known type other than ``excluded_type``."""
    return caseinfo.filter(F.col("apdesc").isNotNull() & T.text_ne("apdesc", excluded_type))


def case_codes(casefailed: DataFrame) -> DataFrame:
    """Distinct (case, failed code, code section) triples of casefailed."""
    return casefailed.select("casekey", "failedcode", "codesection").distinct()


def case_violation_groups(caseinfo: DataFrame, casefailed: DataFrame) -> DataFrame:
    """Each case expanded to its distinct (failedcode, codesection) pairs, or
    one row of NULLs when it has none, labelled with the code-section group."""
    codes = case_codes(casefailed)
    return (
        caseinfo.select("apcasekey")
        .join(codes, F.col("apcasekey") == F.col("casekey"), "left")
        .select(
            "apcasekey",
            "failedcode",
            "codesection",
            T.section_group("codesection").alias("code_viol_grp"),
        )
    )


def residential_filter(col: str = "dordesc", keywords: Sequence[str] = RESIDENTIAL_KEYWORDS):
    """Land use mentions any keyword, ignoring case. NULL never qualifies."""
    return F.coalesce(T.contains_any_ci(col, keywords), F.lit(False))


def action_requests(caselog: DataFrame) -> DataFrame:
    """Case-log rows of type ActionReq (any case, trailing spaces ignored)."""
    return caselog.filter(T.text_eq("logtype", "ActionReq"))


HINT_LABELS = [label for _kw, label in T.SOURCE_KEYWORDS] + [""]


def source_hint_label_counts(caselog: DataFrame) -> DataFrame:
    """Per case, the number of action-request rows whose hint gives each
    label: one column per label in HINT_LABELS (``hints_<i>``) and the total
    ``hint_rows``. A row whose comment has no 'Type Of' prefix (hint 'UNK')
    or no keyword counts under ''.

    One row per case means the result is hash-partitioned on the case key,
    so the join with the case table reuses that partitioning; partial
    aggregation collapses the rows of very busy cases on the map side."""
    reqs = action_requests(caselog)
    hint = T.request_hint("comments", F.lit("UNK"))
    labelled = reqs.select("apcasekey", T.source_label(hint, F.lit("")).alias("hint_label"))
    return labelled.groupBy("apcasekey").agg(
        *[
            F.count(F.when(F.col("hint_label") == F.lit(label), 1)).alias(f"hints_{i}")
            for i, label in enumerate(HINT_LABELS)
        ],
        F.count(F.lit(1)).alias("hint_rows"),
    )


def hint_label_rows(hint_counts_prefix: str = "hints_"):
    """Array of (hint_label, n) structs built from the per-label columns."""
    return F.array(
        *[
            F.struct(F.lit(label).alias("hint_label"), F.col(f"{hint_counts_prefix}{i}").alias("n"))
            for i, label in enumerate(HINT_LABELS)
        ]
    )


def inferred_sources(caselog: DataFrame) -> DataFrame:
    """Per case, the label of the highest-priority keyword found in any of its
    action-request hints. Columns: apcasekey, inferred."""
    reqs = action_requests(caselog)
    hint = T.request_hint("comments")
    return (
        reqs.select("apcasekey", T.source_rank(hint).alias("rank"))
        .filter(F.col("rank").isNotNull())
        .groupBy("apcasekey")
        .agg(F.min("rank").alias("rank"))
        .select("apcasekey", T.label_of_rank("rank").alias("inferred"))
    )


def recorded_source():
    """The recorded source when it is present and not blank, else NULL."""
    return F.when(~T.is_blank("src"), F.col("src"))
