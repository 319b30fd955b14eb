"""Staff-id resolution.

Ids are typed by hand on reviews, conditions and attachments (lower case,
trailing spaces), so they are matched on the folded key. Two lookup modes
exist: *active* only accepts an unexpired identity with a non-blank name, and
shows '' when there is none; *any* accepts every identity and shows NULL when
nothing matches.

The directory is one row per employee, so the join side is small; the plans
leave the broadcast decision to Spark's size-checked planner and adaptive
execution instead of forcing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import text as T


def staff_directory(staff: DataFrame) -> DataFrame:
    """empid, empid_key (folded), active_name ('' unless active and named),
    any_name (as stored)."""
    active = F.col("expdate").isNull() & ~T.is_blank("fullname")
    return staff.select(
        "empid",
        T.fold("empid").alias("empid_key"),
        F.when(active, F.col("fullname")).otherwise(F.lit("")).alias("active_name"),
        F.col("fullname").alias("any_name"),
    )


def resolve_names(df: DataFrame, id_col: str, staff: DataFrame, out_col: str, active_only: bool) -> DataFrame:
    """Add ``out_col``: the name of the employee whose id equals ``id_col``
    ignoring case and trailing spaces."""
    if active_only:
        names = staff.filter(F.col("expdate").isNull() & ~T.is_blank("fullname"))
    else:
        names = staff
    names = names.select(T.fold("empid").alias("_staff_key"), F.col("fullname").alias("_staff_name"))
    joined = df.join(names, T.fold(id_col) == F.col("_staff_key"), "left")
    name = F.col("_staff_name")
    if active_only:
        name = F.coalesce(name, F.lit(""))
    return joined.withColumn(out_col, name).drop("_staff_key", "_staff_name")


def _without_one(key: str) -> Column:
    """The text in ``key`` and what is left of it without any one character."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.overlay(key, F.lit(""), i, F.lit(1)))
    return F.array_distinct(F.concat(F.array(key), shorter))


def _swapped(a: str, b: str) -> Column:
    """Whether ``a`` is ``b`` with two adjacent characters exchanged."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    return F.exists(places, lambda i: F.overlay(a, F.reverse(F.substring(a, i, F.lit(2))), i, F.lit(2)) == F.col(b))


def ids_within_one_edit(typed: DataFrame, staff: DataFrame, id_col: str = "typed_id") -> DataFrame:
    """Columns ``id_key``, ``empid`` and ``fullname``: each employee whose id
    is one typing error away from a value of ``id_col``, both folded. An error
    is a missing, extra or wrong character, or two adjacent ones exchanged.

    Two such ids always have a text in common once each may lose a character,
    so they meet in a plain equality join over those texts. Blank ids are left
    out."""
    keys = typed.select(T.fold(id_col).alias("id_key")).filter(F.col("id_key") != "").distinct()
    known = staff.select(T.fold("empid").alias("empid_key"), "empid", "fullname").filter(F.col("empid_key") != "")
    met = (
        keys.withColumn("part", F.explode(_without_one("id_key")))
        .join(known.withColumn("part", F.explode(_without_one("empid_key"))), "part")
        .filter(F.col("id_key") != F.col("empid_key"))
    )
    near = (F.levenshtein("id_key", "empid_key") == 1) | _swapped("id_key", "empid_key")
    return met.filter(near).select("id_key", "empid", "fullname").distinct()
