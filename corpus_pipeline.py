"""Turn raw documents into packed training sequences.

Each stage takes what the one before kept, written to the shared folder and
read again, so a lost executor or a failed stage never costs more than that
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.decontamination import find_benchmark_items
from civicflow.llm.near_duplicates import near_duplicate_groups
from civicflow.llm.packing import pack_documents
from civicflow.llm.quality import classify_quality, toxic_labels, trusted_documents
from civicflow.llm.repeated_passages import remove_repeated_passages
from civicflow.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted ones and hold no toxic passage."""
    # Numbered names keep columns of any name apart from those that are added.
    names = {c: f"column_{k}" for k, c in enumerate(docs.columns)}
    scored = classify_quality(
        docs.toDF(*names.values()), trusted_documents(spark, sf_dir), names["doc_id"], names["text"], names["lang"],
        toxic_labels(spark, sf_dir),
    )
    return scored.filter("accepted").select(*[F.col(new).alias(c) for c, new in names.items()])


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id. Of
    rows that share id and text, or text alone without an id, one stays."""
    groups = materialize(near_duplicate_groups(docs).select("doc_id", "kept"), "pipeline")
    copies = groups.filter("not kept").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    again = groups.groupBy(F.col("doc_id").alias("_again")).count().filter("count > 1").select("_again")
    if again.isEmpty():
        return left
    same = F.col("doc_id").eqNullSafe(F.col("_again"))
    return left.join(again, same, "left_anti").unionByName(left.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold. Where a cut
    parts a character, its other bytes go too. A document of which nothing is
    left is dropped; a null text becomes empty."""
    cut = remove_repeated_passages(docs, carry=[c for c in docs.columns if c != "text"])
    whole = F.col("kept").cast("string")
    # Bytes of a parted character become U+FFFD.
    rest = F.replace(F.make_valid_utf8(whole), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    text = F.when(F.col("n_removed") == 0, whole).otherwise(rest)
    cut = cut.filter("n_removed = 0 or n_removed < n_bytes").withColumn("text", text)
    fields = {c: F.col("text") if c == "text" else F.col(f"carried.{c}") for c in docs.columns}
    if "n_chars" in fields:
        fields["n_chars"] = F.length("text").cast("long")
    return cut.select(*[c.alias(name) for name, c in fields.items()])


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item of the benchmark."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(materialize(leaks, "pipeline"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("repeated-passage removal", cut_repeats),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline")
    return docs
