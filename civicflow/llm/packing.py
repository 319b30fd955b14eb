"""Pack documents into fixed-length training sequences, in their order.

The tokens of a partition's documents form one stream, cut into sequences of
at most 2048 tokens. A cut may fall between documents, between sentences, or,
where a sentence is long, inside it. Dynamic programming picks the cuts with
the least sum of padding and penalties for parting a document. The best cut
before a position is a minimum over a window that only moves forward, so a
monotone queue finds it in constant time.

The stream is handled in stretches of bounded size. The sequence that is still
open at the end of one starts the next, so stretches cost no padding, and each
partition pads only as much as its own cuts ask for.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import textbytes as tb
from civicflow.llm.tokens import encoder, vocabulary_path

SEQUENCE_TOKENS = 2048
#: Follows each document.
END_OF_DOCUMENT = 1

#: What a cut costs, in tokens of padding.
SENTENCE_CUT = 4
HARD_CUT = 8
#: Where no sentence ends, a cut may fall after as many tokens.
HARD_STEP = 16


def best_cuts(places: list[int], penalties: list[int], width: int, open_end: bool = False) -> list[int]:
    """The cuts, from ``places`` (rising, first 0, steps of at most ``width``),
    that part [0, places[-1]] at the least cost: for each part ``width`` minus
    its length, and the penalty of the cut that ends it. With ``open_end`` the
    last part costs nothing, as more will follow it."""
    n = len(places)
    before, costs = [0] * n, [0] * n
    queue, values = [0] * n, [0] * n  # places with rising cost + place
    head = tail = 0
    for j in range(1, n):
        here = places[j]
        while places[queue[head]] < here - width:
            head += 1
        before[j] = queue[head]
        value = values[head] + width + penalties[j]  # cost + place of j
        costs[j] = value - here
        while tail >= head and values[tail] >= value:
            tail -= 1
        tail += 1
        queue[tail], values[tail] = j, value
    if open_end and n > 1:
        before[-1] = min(range(bisect_left(places, places[-1] - width), n - 1), key=costs.__getitem__)
    cuts, j = [], n - 1
    while j:
        cuts.append(places[j])
        j = before[j]
    return cuts[::-1]


def _cut_places(ids: np.ndarray, ends: np.ndarray, sentence: np.ndarray) -> tuple[list[int], list[int]]:
    """Places for cuts in a stream whose documents end at ``ends``, and the
    penalty of each."""
    soft = np.flatnonzero(sentence[ids]) + 1
    places = np.union1d(np.concatenate(([0], ends)), soft)
    gaps = np.diff(places)
    steps = (gaps - 1) // HARD_STEP
    within = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1
    hard = np.repeat(places[:-1], steps) + within * HARD_STEP
    penalty = np.full(len(places), SENTENCE_CUT)
    penalty[np.isin(places, ends)] = 0
    order = np.argsort(np.concatenate((places, hard)), kind="stable")
    return (
        np.concatenate((places, hard))[order].tolist(),
        np.concatenate((penalty, np.full(len(hard), HARD_CUT)))[order].tolist(),
    )


class _Stream:
    """Documents, or rests of documents, that no finished sequence holds yet."""

    def __init__(self, width: int, sentence: np.ndarray):
        self.width, self.sentence = width, sentence
        self.base = TaskContext.get().partitionId() << 33
        self.sequences = 0
        self.ids = np.zeros(0, np.uint32)
        self.docs: list[tuple] = []  # (doc id, start, length, tokens of the document)

    def add(self, doc_ids: list, ids: np.ndarray, offsets: np.ndarray) -> None:
        sizes = np.diff(offsets).tolist()
        self.ids = np.concatenate((self.ids, ids))
        self.docs += [(d, 0, n, n) for d, n in zip(doc_ids, sizes)]

    def take(self, all_: bool) -> pa.RecordBatch:
        """The pieces of all finished sequences, or of all there are."""
        ends = np.cumsum([d[2] for d in self.docs])
        cuts = best_cuts(*_cut_places(self.ids, ends, self.sentence), self.width, not all_) if len(ends) else []
        if not all_:
            cuts = cuts[:-1]
        rows, at, begin, k = [], 0, 0, 0
        rest = self.docs
        while k < len(cuts):
            doc, start, length, tokens = rest[at]
            done = min(length, cuts[k] - begin)
            offset = begin - (cuts[k - 1] if k else 0)
            rows.append((doc, start, done, tokens, self.base + self.sequences, offset))
            begin += done
            if done == length:
                at += 1
            else:
                rest[at] = (doc, start + done, length - done, tokens)
            if begin == cuts[k]:
                k += 1
                self.sequences += 1
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 6)]
        # The pieces lie end to end in the stream.
        bounds = np.cumsum([0, *(row[2] for row in rows)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(self.ids[:begin].astype(np.int32)))
        self.docs, self.ids = rest[at:], self.ids[begin:]
        return pa.RecordBatch.from_arrays(
            [*columns, ids], ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        )


def _with_checksums(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """``pieces`` with the CRC-32 of each one's ids as little-endian unsigned
    32-bit numbers."""
    ids = pieces.column("ids")
    bounds = ids.offsets.to_pylist()
    raw = memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
    sums = [zlib.crc32(raw[4 * i:4 * j]) for i, j in zip(bounds, bounds[1:])]
    return pieces.append_column("ids_crc32", pa.array(sums, pa.int64()))


def _pack(path: str, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        stream = _Stream(width, encode.ends_sentence)
        for batch in batches:
            data, offsets = tb.text_bytes(batch.column(1))
            for i, j in tb.chunks(offsets):
                ids, bounds = encode.encode(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                stream.add(
                    batch.column(0).slice(i, j - i).to_pylist(),
                    np.insert(ids, bounds[1:], END_OF_DOCUMENT), bounds + np.arange(len(bounds)),
                )
                yield stream.take(False)
        yield stream.take(True)

    return run


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SEQUENCE_TOKENS, vocabulary: str | None = None,
    checksums: bool = False,
) -> DataFrame:
    """One row per piece of a document: ``id_col``, start (ids of the document
    before it), length, doc_tokens (ids of the whole document), sequence_id,
    offset (where the piece lies in its sequence) and ids (its tokens). With
    ``checksums`` also ids_crc32, by which a reader can tell that the ids are whole.

    Each document's ids are followed by END_OF_DOCUMENT; a null or empty text
    consists of that alone. Ids of documents may be null or repeat; every row
    is packed. Further columns of ``docs`` are ignored."""
    pack = _pack(vocabulary or vocabulary_path(), width)
    schema = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
    if checksums:
        packed = source.mapInArrow(lambda batches: map(_with_checksums, pack(batches)), schema + ", ids_crc32 long")
    else:
        packed = source.mapInArrow(pack, schema)
    return packed.withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    tb.limit_batches(spark)
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), checksums=True)
