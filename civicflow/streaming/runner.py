"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicflow.session import job_folder, path_tag
from civicflow.sources.tables import CATALOG_PREFIX, schema_of


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Stream the files of table ``name``.

    ``source`` may name any folder (or glob) of Parquet files with the
    table's schema; by default it is ``<tables_dir>/<name>.parquet``, matched
    through an exact one-name glob so that it works whether that path is a
    single file or a folder of part files. A ``catalog:<database>`` location
    streams the catalog table of that name."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source is None and tables_dir.startswith(CATALOG_PREFIX):
        table = f"{tables_dir[len(CATALOG_PREFIX):]}.{name}"
        return reader.table(table).select(*schema_of(name).fieldNames())
    path = source or f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    return reader.schema(schema_of(name)).parquet(path)


def locations(spark: SparkSession, tables_dir: str, job: str, checkpoint: str | None, target: str | None):
    base = job_folder(spark, "streams", path_tag(tables_dir), job)
    return checkpoint or f"{base}/checkpoint", target or f"{base}/table"


def run_stream(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    every: str | None = None,
):
    """Start the streaming query.

    Without ``every`` it processes all data available now in micro-batches,
    stops, and returns the id of the last batch this run processed (None
    when none ran). With ``every`` (e.g. "1 minute") it keeps running on a
    processing-time trigger and the running StreamingQuery is returned."""
    writer = (
        df.writeStream.queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
        .outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    batches = [p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0]
    return max(batches) if batches else None


def overwrite_to(target: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that replaces ``target`` with the batch (complete-mode
    results): replaying a batch after a failure rewrites the same content."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
