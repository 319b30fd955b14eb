"""Count the tokens of documents in flat token files that have no index.

A token file holds nothing but the ids of one document after another, each
followed by an end-of-document id. A stream is stored in blocks of fixed size,
so documents run across blocks. Every block is searched for the end id on its
own, in one vectorised pass. A prefix scan over the blocks' summaries, a few
numbers for each, then tells how many tokens and documents lie before a block
and how much of its first document earlier blocks hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicflow.llm import textbytes as tb
from civicflow.llm.tokens import encoder, vocabulary_path
from civicflow.session import fresh_folder, materialize

#: ``<|endoftext|>`` of the word vocabulary; its ids fit in two bytes.
END_ID = 49407
#: Size of a block in tokens.
BLOCK_TOKENS = 1 << 22


def _write(folder: str, vocabulary: str, block: int):
    def put(stream: int, number: int, ids: np.ndarray) -> None:
        files, root = fs.FileSystem.from_uri(folder)
        final = f"{root}/{stream:08d}-{number:08d}.tokens"
        # A task that runs again writes the same bytes and replaces them whole.
        part = f"{root}/_{stream:08d}-{number:08d}.{TaskContext.get().taskAttemptId()}"
        with files.open_output_stream(part) as out:
            out.write(ids.astype("<u2").tobytes())
        files.move(part, final)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, plain_specials=True)
        stream = TaskContext.get().partitionId()
        number = documents = 0
        rest = np.zeros(0, np.uint16)
        for batch in batches:
            data, offsets = tb.text_bytes(batch.column(1))
            for i, j in tb.chunks(offsets):
                ids, bounds = encode.encode(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                rest = np.concatenate((rest, np.insert(ids, bounds[1:], END_ID).astype(np.uint16)))
                while len(rest) >= block:
                    put(stream, number, rest[:block])
                    rest, number = rest[block:], number + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(batch.num_rows, stream)), pa.array(documents + np.arange(batch.num_rows))],
                ["id", "stream", "position"],
            )
            documents += batch.num_rows
        if len(rest):
            put(stream, number, rest)

    return run


def write_token_files(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
    vocabulary: str | None = None, block: int = BLOCK_TOKENS,
) -> DataFrame:
    """Write the ids of all texts to flat files in ``folder``, which all
    executors must reach, one stream for each partition. Returns where each
    document went: (id, stream, position). A null text has no ids."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    return materialize(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(
            _write(folder, vocabulary or vocabulary_path(), block), "id long, stream long, position long"
        ),
        "tokens",
    )


def _scan(end_id: int):
    """(path, content) to a summary of each block and the lengths between its
    end ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream, number = path.rsplit("/", 1)[1].split(".")[0].split("-")
                ids = np.frombuffer(content.as_buffer(), "<u2")
                ends = np.flatnonzero(ids == end_id)
                lengths = np.diff(np.concatenate(([-1], ends))) - 1
                row = {
                    "stream": [int(stream)], "block": [int(number)], "tokens": [len(ids)],
                    "last_end": [int(ends[-1]) if len(ends) else None], "lengths": [lengths],
                }
                yield pa.RecordBatch.from_pydict(row, pa.schema([
                    *((k, pa.int64()) for k in ("stream", "block", "tokens", "last_end")), ("lengths", pa.list_(pa.int64())),
                ]))

    return run


def count_document_tokens(spark: SparkSession, folder: str, end_id: int = END_ID) -> DataFrame:
    """Per document in the token files of ``folder``: stream, position in it
    (from 0), n_tokens without the end id, and complete, which is false for
    ids at the end of a stream that no end id follows."""
    blocks = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    blocks = materialize(
        blocks.select("path", "content").mapInArrow(
            _scan(end_id), "stream long, block long, tokens long, last_end long, lengths array<long>"
        ),
        "tokens",
    )
    stream = Window.partitionBy("stream").orderBy("block")
    before = stream.rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.select("stream", "block", "tokens", "last_end", F.size("lengths").alias("ends"))
    sums = sums.withColumn("begin", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    sums = sums.select(
        "stream", "block",
        F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("first"),
        # Tokens of the open document in earlier blocks.
        (F.col("begin") - 1 - F.coalesce(F.max(F.col("begin") + F.col("last_end")).over(before), F.lit(-1))).alias("carried"),
        "tokens", "last_end", "ends", F.lead("block").over(stream).isNull().alias("final"),
    )
    found = blocks.select("stream", "block", F.posexplode("lengths").alias("k", "length")).join(
        sums.select("stream", "block", "first", "carried"), ["stream", "block"]
    ).select(
        "stream", (F.col("first") + F.col("k")).alias("position"),
        (F.col("length") + F.when(F.col("k") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"),
        F.lit(True).alias("complete"),
    )
    rest = F.coalesce(F.col("tokens") - 1 - F.col("last_end"), F.col("tokens") + F.col("carried"))
    open_ = sums.filter(F.col("final") & (rest > 0)).select(
        "stream", (F.col("first") + F.col("ends")).alias("position"), rest.alias("n_tokens"), F.lit(False).alias("complete")
    )
    return found.unionByName(open_)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document: all ``documents`` are written to flat token
    files, and the counts are found by scanning those."""
    folder = fresh_folder(spark, "work", "token-files")
    placed = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder)
    return placed.join(count_document_tokens(spark, folder), ["stream", "position"]).select(
        F.col("id").alias("doc_id"), "n_tokens", "stream", "position"
    )
