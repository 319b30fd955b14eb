"""History of tables that each refresh replaces.

A snapshot is compared with the one before and only what came and went is
written, one partition a snapshot. From those changes follow the periods in
which each row was valid, and any past snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.plans.productivity import noc_approval_rows
from civicflow.session import job_folder, path_tag, resolve_as_of
from civicflow.sources.tables import Tables
from civicflow.streaming.runner import read_or_empty

#: What identifies an approval in its snapshot.
APPROVAL_COLUMNS = ["apno", "condtype", "aprvby", "aprvdttm", "aprved"]


def _changes(spark: SparkSession, target: str, row_schema: str) -> DataFrame:
    return read_or_empty(spark, f"{target}/changes", f"row {row_schema}, step int, run date")


def _held(changes: DataFrame) -> DataFrame:
    return changes.groupBy("row").agg(F.sum("step").alias("n")).filter("n > 0").select("row")


def add_snapshot(spark: SparkSession, rows: DataFrame, taken: _dt.date, target: str) -> None:
    """Add the snapshot of a day to the history at ``target``, after those of
    earlier days. Repeated rows count once, and NULLs equal each other. Adding
    a snapshot again writes the same changes again."""
    new = rows.select(F.struct(*rows.columns).alias("row")).distinct()
    old = _held(_changes(spark, target, new.schema["row"].dataType.simpleString()).filter(F.col("run") < D.date_literal(taken)))
    both = new.withColumn("step", F.lit(1)).unionByName(old.withColumn("step", F.lit(-1)))
    changed = both.groupBy("row").agg(F.sum("step").cast("int").alias("step")).filter("step != 0")
    changed.write.mode("overwrite").parquet(f"{target}/changes/run={taken:%Y-%m-%d}")


def snapshot_at(spark: SparkSession, target: str, day: _dt.date) -> DataFrame:
    """The latest snapshot taken up to a day."""
    return _held(spark.read.parquet(f"{target}/changes").filter(F.col("run") <= D.date_literal(day))).select("row.*")


def validity_periods(spark: SparkSession, target: str) -> DataFrame:
    """All rows that any snapshot held, with valid_from, the day of the first
    snapshot of an unbroken run that holds the row, and valid_to, the day of
    the next one, which lacks it (NULL: the last one still holds it)."""
    changes = spark.read.parquet(f"{target}/changes")
    following = F.lead("run").over(Window.partitionBy("row").orderBy("run"))
    return changes.withColumn("valid_to", following).filter("step = 1").select("row.*", F.col("run").alias("valid_from"), "valid_to")


def record_noc_approvals(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None, target: str | None = None
) -> DataFrame:
    """Add the notice-of-commencement approvals as of the run time to their
    history, and return the history as validity periods."""
    as_of = resolve_as_of(spark, as_of)
    target = target or job_folder(spark, "tables", path_tag(tables_dir), "noc_aprvls_history")
    add_snapshot(spark, noc_approval_rows(Tables(spark, tables_dir), as_of).select(*APPROVAL_COLUMNS), as_of.date(), target)
    return validity_periods(spark, target)
