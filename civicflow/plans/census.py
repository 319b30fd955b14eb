"""Census block-group population from landed API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import job_folder, path_tag
from civicflow.sources import census as CS
from civicflow.sources import sinks
from civicflow.sources.tables import Tables

#: Florida (state 12), Orange County (county 095).
DEFAULT_STATE = "12"
DEFAULT_COUNTY = "095"


def census_block_groups(
    spark: SparkSession,
    tables_dir: str,
    variables: Sequence[str] = CS.ACS_VARIABLES,
    state: str = DEFAULT_STATE,
    county: str = DEFAULT_COUNTY,
) -> DataFrame:
    """Block groups of one state and county from every accepted response:
    the requested variables, then the geography columns, all as strings.
    A block group fetched by several responses appears once per response
    row, as landed."""
    columns = list(variables) + [c for c in CS.GEOGRAPHY_COLUMNS if c not in variables]
    rows = CS.accepted_rows(Tables(spark, tables_dir).census_payloads, columns)
    return rows.filter((F.col("state") == state) & (F.col("county") == county)).select(
        *[CS.output_name(c) for c in columns]
    )


def load_block_groups(
    spark: SparkSession,
    tables_dir: str,
    csv_path: str | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = "acs_block_groups",
    jdbc_properties: dict | None = None,
    **selection,
) -> int:
    """Write the block-group extract to a CSV folder and/or a database table.

    When no accepted response yields a row, nothing is written and earlier
    output stays in place. Returns the number of rows written."""
    rows = census_block_groups(spark, tables_dir, **selection).persist()
    try:
        n = rows.count()
        if n == 0:
            return 0
        if csv_path:
            sinks.csv_sink(rows, csv_path)
        if jdbc_url:
            sinks.jdbc_replace_sink(rows, jdbc_url, jdbc_table, jdbc_properties)
        return n
    finally:
        rows.unpersist()


def census_payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that cannot be loaded, with the first reason each fails."""
    checked = CS.validated(Tables(spark, tables_dir).census_payloads)
    return checked.filter(F.col("reason").isNotNull()).select("payload_id", "status_code", "reason", "body")


def census_header_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names that successful responses actually carry."""
    return CS.header_catalog(Tables(spark, tables_dir).census_payloads)


def _count_value(c: str):
    """A cell as a non-negative base-10 integer, NULL when it is not one."""
    return F.when(F.col(c).rlike(r"^[0-9]+\z"), F.expr(f"try_cast(`{c}` AS BIGINT)"))


def census_county_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population totals per state and county over all accepted responses,
    each block group (GEO_ID) taken once, from its latest response."""
    measures = ["B01001_001E", "B01001_002E", "B01001_026E"]
    rows = CS.accepted_rows(Tables(spark, tables_dir).census_payloads)
    latest = rows.groupBy("GEO_ID").agg(
        F.max(F.struct("payload_id", "row_pos", "state", "county", *measures)).alias("r")
    ).select("GEO_ID", "r.state", "r.county", *[f"r.{m}" for m in measures])
    values = [_count_value(m) for m in measures]
    skipped = sum((F.when(v.isNull(), 1).otherwise(0) for v in values), F.lit(0))
    return latest.groupBy("state", "county").agg(
        F.count_distinct("GEO_ID").alias("block_groups"),
        F.coalesce(F.sum(values[0]), F.lit(0)).cast("long").alias("total_pop"),
        F.coalesce(F.sum(values[1]), F.lit(0)).cast("long").alias("male_pop"),
        F.coalesce(F.sum(values[2]), F.lit(0)).cast("long").alias("female_pop"),
        F.sum(skipped).cast("long").alias("skipped_values"),
    )


def census_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened data rows of every accepted response (all states and
    counties): payload id, row position and the requested columns."""
    return CS.accepted_rows(Tables(spark, tables_dir).census_payloads)


def census_block_groups_export(
    spark: SparkSession, tables_dir: str, csv_path: str | None = None, **selection
) -> DataFrame:
    """Write the block-group extract as CSV (header row, values as text) and
    return the file contents as read back. ``csv_path`` defaults to a folder
    under the shared root keyed by the input folder."""
    csv_path = csv_path or job_folder(spark, "exports", path_tag(tables_dir), "acs_block_groups_csv")
    rows = census_block_groups(spark, tables_dir, **selection)
    sinks.csv_sink(rows, csv_path)
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(rows.schema)
        .csv(csv_path)
    )
