"""Run-level settings shared by every job: the pinned report time and the
shared folder used for checkpoints, stream progress and written tables."""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid

from pyspark.sql import SparkSession

#: Report time used when neither the caller nor the session names one. The
#: jobs are reproducible only with a pinned clock, so no job reads "now".
DEFAULT_AS_OF = _dt.datetime(2025, 7, 1, 12, 0, 0)

#: Session setting that overrides DEFAULT_AS_OF, e.g. "2024-11-02 12:00:00".
AS_OF_CONF = "civicflow.as_of"


def resolve_as_of(spark: SparkSession, as_of: _dt.datetime | str | None = None) -> _dt.datetime:
    """Return the single report time of a run.

    Resolution order: the explicit argument, the session setting
    ``civicflow.as_of``, then DEFAULT_AS_OF. The value is zone-less and is
    resolved once, so every cut-off and ``run_date`` of a job agree.
    """
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.strip())
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime(as_of.year, as_of.month, as_of.day)
    return as_of.replace(tzinfo=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    It is read from the session setting ``spark.checkpoint.dir`` (or the
    context's checkpoint directory when one was set in code). A session
    without either uses its warehouse, the other location that Spark already
    requires every executor to reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the shared root, e.g. job_folder(spark, "streams", "x")."""
    return "/".join([shared_root(spark), "civicflow", *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, never-used path under the shared root (for one-off writes)."""
    return job_folder(spark, *parts, uuid.uuid4().hex)


def path_tag(path: str) -> str:
    """A short stable tag for an input path, so that stream checkpoints of
    different inputs never mix. A URI means the same from every working
    directory and is hashed as given; a plain path is made absolute first."""
    if "://" not in path and not path.startswith("file:"):
        path = os.path.abspath(path)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def materialize(df, name: str = "work"):
    """Write ``df`` once as Parquet to a fresh folder under the shared root
    and return a frame reading it back.

    Multi-pass work (model fitting, iterative propagation) then reads its
    inputs instead of recomputing them, and lost executors never force a
    replay of the whole lineage. Unlike ``checkpoint()`` on an unpersisted
    frame, the plan is computed once."""
    spark = df.sparkSession
    path = fresh_folder(spark, "work", name)
    df.write.parquet(path)
    return spark.read.parquet(path)


#: Session settings recommended for large inputs. Adaptive execution
#: coalesces small shuffle partitions, splits skewed join partitions (the
#: case log and status history have very hot keys) and converts joins to
#: broadcasts only after measuring the real size of a side. Streaming state
#: lives in RocksDB so that per-key state never has to fit in the heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder):
    """Apply CLUSTER_SETTINGS to a ``SparkSession.builder``. Call it before
    your own ``.config(...)`` calls: later settings win."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
