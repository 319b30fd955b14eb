"""Plan reviews and permit states over time: what reviewers have on hand, how
the task tracker agrees with the permit system, and the routes of permits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.functions import text as T
from civicflow.operators import permits as P
from civicflow.operators import sequences as S
from civicflow.operators.matching import match_nearest
from civicflow.session import materialize
from civicflow.sources.tables import Tables


def reviewer_load_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of plan reviews that each reviewer has on hand, with a row for
    every moment at which it changes. Reviews assigned to nobody are counted
    under a NULL reviewer."""
    tasks = Tables(spark, tables_dir).reviewtask.filter("compdttm is null or compdttm > assigndttm")
    steps = tasks.select(
        T.fold("assignto").alias("reviewer"),
        F.explode(
            F.array(
                F.struct(F.col("assigndttm").alias("ts"), F.lit(1).alias("n")),
                F.struct(F.col("compdttm").alias("ts"), F.lit(-1).alias("n")),
            )
        ).alias("step"),
    ).select("reviewer", "step.*").filter("ts is not null")
    return S.running_total(steps, "reviewer", "ts", "n").withColumnRenamed("total", "open_reviews")


def review_tracker_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan reviews of the task tracker matched one to one with those of the
    permit system, by permit, department and nearest due time, and what either
    side lacks. Exact repeats in the permit system count once."""
    t = Tables(spark, tables_dir)
    key = F.when(
        F.col("apbldgkey").isNotNull() & F.col("dept").isNotNull(), F.struct("apbldgkey", T.fold("dept").alias("dept"))
    )
    # Numbered once and written, so that a lost task can't number them anew.
    tasks = materialize(t.reviewtask.withColumn("id", F.monotonically_increasing_id()), "matching")
    reviews = materialize(t.bldgreview.distinct().withColumn("id", F.monotonically_increasing_id()), "matching")
    pairs = match_nearest(
        tasks.select(key.alias("key"), F.col("suspdt").alias("ts"), F.col("reviewtaskkey").alias("rank"), "id"),
        reviews.select(key.alias("key"), F.col("suspdt").alias("ts"), F.col("apbldgreviewtypekey").alias("rank"), "id"),
    )
    tasks = tasks.select("id", "apbldgkey", T.fold("dept").alias("dept"), "reviewtaskkey", F.col("suspdt").alias("task_due"))
    reviews = reviews.select(
        F.col("id").alias("right_id"), F.col("apbldgkey").alias("_permit"), T.fold("dept").alias("_dept"),
        "apbldgreviewtypekey", F.col("suspdt").alias("review_due"),
    )
    left = tasks.join(pairs.withColumnRenamed("left_id", "id"), "id", "left")
    return left.join(reviews, "right_id", "full").select(
        F.when(F.col("id").isNull(), "review_only").when(F.col("_permit").isNull() & F.col("right_id").isNull(), "task_only")
        .otherwise("matched").alias("status"),
        F.coalesce("apbldgkey", "_permit").alias("apbldgkey"),
        F.coalesce("dept", "_dept").alias("dept"),
        "reviewtaskkey",
        "task_due",
        "apbldgreviewtypekey",
        "review_due",
    )


def permit_process_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of permits through the process states, in order of first entry:
    per permit type and route, its permits and their median days from first to
    last entry. Later returns to a state don't change a route."""
    t = Tables(spark, tables_dir)
    # One row for each permit and state, however long its history.
    states = t.bldgstatuslog.filter("statusdttm is not null").groupBy("apbldgkey", T.fold("code").alias("state")).agg(
        F.min("statusdttm").alias("first"), F.max("statusdttm").alias("last")
    )
    steps = F.array_sort(F.collect_list(F.when(F.col("state").isNotNull(), F.struct("first", "state"))))
    routes = states.groupBy("apbldgkey").agg(
        F.array_join(F.transform(steps, lambda s: s["state"]), " > ").alias("path"),
        D.day_diff(F.min("first"), F.max("last")).alias("days"),
    )
    per_days = (
        t.bldgappl.select("apbldgkey", P.appl_type().alias("appl_type"))
        .join(routes, "apbldgkey")
        .groupBy("appl_type", "path", "days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The median is the first value up to which half of the permits lie.
    route = Window.partitionBy("appl_type", "path")
    ranked = per_days.withColumns({"upto": F.sum("n").over(route.orderBy("days")), "permits": F.sum("n").over(route)})
    return ranked.groupBy("appl_type", "path", "permits").agg(
        F.min(F.when(2 * F.col("upto") >= F.col("permits"), F.col("days"))).alias("median_days")
    )
