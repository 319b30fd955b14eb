"""Bucketed storage of the operational tables for co-located joins.

Nearly every report joins or groups child tables with their parent on the
case key or the permit key. When the tables are written bucketed (and
sorted) on those keys with the same bucket count, Spark plans those joins
and aggregates without an exchange, so daily reporting over very large
tables stops re-shuffling the same keys on every run.

``write_bucketed`` writes the tables into a catalog database; every job
then reads them by passing ``"catalog:<database>"`` as its tables location.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from civicflow.sources.tables import SCHEMAS, read_table

#: The key each table is bucketed on: the case key for enforcement tables,
#: the permit key for permit tables.
BUCKET_KEYS = {
    "caseinfo": "apcasekey",
    "caseinsp": "apcasekey",
    "casehearing": "casekey",
    "caselog": "apcasekey",
    "casefailed": "casekey",
    "bldgappl": "apbldgkey",
    "bldgstatuslog": "apbldgkey",
    "bldgreview": "apbldgkey",
    "bldgcond": "apbldgkey",
}


def write_bucketed(spark: SparkSession, tables_dir: str, database: str, buckets: int) -> list[str]:
    """Copy the tables of ``tables_dir`` into catalog ``database``, bucketed
    and sorted on their join key (tables without one are copied as they
    are). Returns the table names written."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    written = []
    for name in SCHEMAS:
        df = read_table(spark, tables_dir, name)
        writer = df.write.mode("overwrite").format("parquet")
        key = BUCKET_KEYS.get(name)
        if key:
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")
        written.append(name)
    return written
