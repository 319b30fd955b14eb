"""Fingerprints of documents that survive edits and shifts.

A rolling gear hash cuts a text into short chunks where the hash of the last 16
bytes shows a pattern, so an inserted or removed passage changes only the
chunks around it. Chunk sizes are normalised: the pattern is rarer before the
usual size than after it. The fingerprint is the set of chunk digests, each
with the bytes it stands for. The bytes in chunks that both texts hold measure
containment, as a share of either text's own bytes, and likeness, as a share of
the larger text's. An excerpt is contained in its source but not much like it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import textbytes as tb

#: Sizes of chunks in bytes. The least size is also the width of the hash.
LEAST, USUAL, MOST = 16, 32, 160
#: Bits that must be zero for a cut before and after the usual size.
RARE_BITS, FREQUENT_BITS = 6, 3

_STRETCH = 1 << 21
_GEAR = np.random.default_rng(577).integers(0, 1 << 32, 256, dtype=np.uint32)
_ENTRY = np.dtype([("digest", "<u4"), ("size", "<u4")])


def _gear(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last LEAST gear values, each shifted by
    its distance: what a shift-and-add loop over them would hold."""
    h, width = _GEAR[data], 1
    while width < LEAST:
        h[width:] += h[:-width] << np.uint32(width)
        width *= 2
    return h


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, end) of all chunks. All texts advance chunk by chunk together."""
    h = _gear(data)
    none = np.array([len(data) + MOST])
    rare = np.concatenate((np.flatnonzero(h >> np.uint32(32 - RARE_BITS) == 0) + 1, none))
    frequent = np.concatenate((np.flatnonzero(h >> np.uint32(32 - FREQUENT_BITS) == 0) + 1, none))
    text = np.flatnonzero(np.diff(offsets))
    at, stop = offsets[text], offsets[text + 1]
    texts, ends = [], []
    while len(text):
        early = rare[np.searchsorted(rare, at + LEAST)]
        late = frequent[np.searchsorted(frequent, at + USUAL)]
        cut = np.minimum(np.where(early < at + USUAL, early, np.minimum(late, at + MOST)), stop)
        texts.append(text)
        ends.append(cut)
        more = cut < stop
        text, at, stop = text[more], cut[more], stop[more]
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    texts, ends = np.concatenate(texts), np.concatenate(ends)
    order = np.argsort(ends)
    return texts[order], ends[order]


def _chunk_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For all texts in order: text << 32 | digest of each distinct chunk, and
    the bytes in it."""
    data, offsets = tb.text_bytes(pa.array(texts, pa.string()))
    keys, sizes = [np.zeros(0, np.uint64)], [np.zeros(0)]
    for i, j in tb.chunks(offsets, _STRETCH):
        own, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        text, end = chunk_ends(own, at)
        if not len(text):
            continue
        start = np.concatenate(([0], end[:-1]))
        digest = tb.SubstringHash(own).of(start, end) >> np.uint64(32)
        key, place = np.unique((text + i).astype(np.uint64) << np.uint64(32) | digest, return_inverse=True)
        keys.append(key)
        sizes.append(np.bincount(place, end - start))
    return np.concatenate(keys), np.concatenate(sizes)


def _written(sets: tuple[np.ndarray, np.ndarray], count: int) -> list[str]:
    keys, sizes = sets
    entries = np.empty(len(keys), _ENTRY)
    entries["digest"], entries["size"] = keys & np.uint64(0xFFFFFFFF), sizes
    bounds = np.searchsorted(keys >> np.uint64(32), np.arange(count + 1)).tolist()
    return [base64.b64encode(entries[s:e].tobytes()).decode() for s, e in zip(bounds, bounds[1:])]


def _containment(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], count: int) -> list[np.ndarray]:
    """For texts in one order: the shared bytes over those of the larger text,
    of the text in a, and of that in b. An empty text is contained in any, and
    alike to an empty one."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    number = lambda keys: (keys >> np.uint64(32)).astype(np.int64)
    shared = np.bincount(number(a[0][i]), np.minimum(a[1][i], b[1][j]), count)
    sizes = [np.bincount(number(keys), size, count) for keys, size in (a, b)]
    return [np.where(size > 0, shared / np.maximum(size, 1), 1.0) for size in (np.maximum(*sizes), *sizes)]


def _compared(a: str, b: str) -> list[float]:
    sets = []
    for text in (a, b):
        entries = np.frombuffer(base64.b64decode(text), _ENTRY)
        sets.append((entries["digest"].astype(np.uint64), entries["size"].astype(float)))
    return [float(share[0]) for share in _containment(*sets, 1)]


def fingerprint_likeness(a: str, b: str) -> float:
    """Likeness of two written fingerprints, from 0 to 1."""
    return _compared(a, b)[0]


def fingerprint_containment(a: str, b: str) -> float:
    """Share of the text behind fingerprint a that the text behind b holds."""
    return _compared(a, b)[1]


def _with_tail(text: str, following: str) -> str:
    """The text with its last third replaced by the start of the next one."""
    size = len(text) // 3
    return text[:len(text) - size] + following[:size]


_RESULT = (
    "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, within_edited double, holds_edited double, "
    "near_next double, within_next double, holds_next double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, guest, id, text), sorted so that a row's next document
    follows it, to rows of _RESULT. A guest ends each part: it belongs to
    another one and is only looked at."""
    open_: list[tuple] = []
    for batch in batches:
        rows = open_ + list(zip(*(c.to_pylist() for c in batch.columns)))
        for i in range(0, len(rows) - 1, 2000):
            part = rows[i:i + 2001]
            pairs = [(x[2], x[3] or "", y[3] or "") for x, y in zip(part, part[1:]) if not x[1]]
            if not pairs:
                continue
            ids, texts, following = map(list, zip(*pairs))
            edited = [_with_tail(t, f) for t, f in zip(texts, following)]
            own, other, after = map(_chunk_sets, (texts, edited, following))
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array(_written(own, n)), pa.array(_written(other, n)),
                    *map(pa.array, _containment(own, other, n)), *map(pa.array, _containment(own, after, n)),
                ],
                [f.split()[0] for f in _RESULT.split(", ")],
            )
        open_ = rows[-1:]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and compare it with an edited copy, whose last
    third comes from the next document by falling id, and with that next
    document. The first document follows the last. For both, ``near_`` is the
    likeness, ``within_`` the share of the text that the other one holds, and
    ``holds_`` the share of the other one that the text holds.

    A null text is empty, with an empty fingerprint. A null id comes last.
    Documents that share an id follow each other in any order. Further columns
    of ``docs`` are ignored.

    The documents are dealt out by ranges of ids, so that neighbours meet. The
    first document of each range also goes to the range before it."""
    lowest = np.iinfo(np.int64).min
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("id"), F.col(text_col).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(source.approxQuantile("id", [k / ranges for k in range(1, ranges)], 0.1 / ranges)).astype(np.int64)

    def number(ids: pa.Array) -> np.ndarray:
        return np.searchsorted(bounds, ids.to_numpy(), "right").astype(np.int32)

    def numbered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(number(batch.column(0))), batch.column(0)], ["part", "id"])

    # One row for each range.
    first = source.select("id").mapInArrow(numbered, "part int, id long").groupBy("part").agg(F.max("id").alias("id")).collect()
    first = sorted((r.part, r.id) for r in first)
    guests = {id_: first[(k + 1) % len(first)][0] for k, (_, id_) in enumerate(first)}

    def dealt(batches):
        for batch in batches:
            part, n = pa.array(number(batch.column(0))), batch.num_rows
            names = ["part", "guest", "id", "text"]
            yield pa.RecordBatch.from_arrays([part, pa.array(np.zeros(n, bool)), *batch.columns], names)
            also = [k for k, id_ in enumerate(batch.column(0).to_pylist()) if id_ in guests]
            if also:
                few = batch.take(pa.array(also))
                part = pa.array([guests[id_] for id_ in few.column(0).to_pylist()], pa.int32())
                yield pa.RecordBatch.from_arrays([part, pa.array(np.ones(len(also), bool)), *few.columns], names)

    return (
        source.mapInArrow(dealt, "part int, guest boolean, id long, text string")
        .repartition(ranges, "part")
        .sortWithinPartitions("part", "guest", F.desc("id"))
        .mapInArrow(_compare, _RESULT)
        .withColumn("id", F.nullif("id", F.lit(lowest)))
        .withColumnRenamed("id", id_col)
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and how they hold up to an edit."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet"))
