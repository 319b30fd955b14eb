"""Sinks: CSV extract, database table replacement, snapshot folders and
session staging. All of them replace earlier output as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicflow.session import materialize


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV part files with a header row.

    Quotes are escaped by doubling, empty strings are written as empty
    fields and surrounding spaces are kept, so values round-trip as text
    (a NULL and an empty string both read back as an empty field)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def jdbc_replace_sink(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table with the rows. Each partition writes through
    its own connection, in parallel."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def snapshot_replace(df: DataFrame, path: str) -> None:
    """Fully replace a Parquet snapshot folder (works on a first run too)."""
    df.write.mode("overwrite").parquet(path)


def temp_stage(df: DataFrame, name: str) -> DataFrame:
    """Write a result once and register it for the session under ``name``,
    replacing an earlier one."""
    staged = materialize(df, name)
    staged.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
