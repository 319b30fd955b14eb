"""Find documents that hold test items of a benchmark, also lightly edited.

An item may differ from the passage in a document by a number of edits in
proportion to its length, its error budget. By the pigeonhole principle, of the
budget plus one pieces into which an item is split, one is untouched. So the
documents are searched for exact pieces only, in one vectorised pass, and each
hit is verified with Myers' bit-parallel edit distance.

Case, punctuation and line breaks don't count: both sides are compared as
lower-case words with single spaces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import textbytes as tb

#: One edit is allowed for so many bytes of an item; also the least length of
#: its pieces. Shorter pieces would occur in clean text all the time.
BYTES_PER_EDIT = 16
#: Shorter items have no room for edits and are searched for word for word.
LEAST_ITEM = 40
#: Items of fewer words say nothing about where a text comes from, and are skipped.
LEAST_WORDS = 4
#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with single spaces, and the offsets of each text. The texts must
    be in lower case."""
    plain = tb.PLAIN[data]
    space = plain == 0x20
    keep = ~space
    keep[1:] |= ~space[:-1]
    return plain[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def myers_distance(pattern: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any part of ``text``,
    and where the first such part ends. One machine word of any length holds a
    column of the distance matrix."""
    m = len(pattern)
    if not m:
        return 0, 0
    masks: dict[int, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best = (m, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        plus = down | (~(diagonal | up) & full)
        minus = up & diagonal
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
        plus = plus << 1 & full
        up = (minus << 1 & full) | (~(diagonal | plus) & full)
        down = plus & diagonal
        if score < best[0]:
            best = score, end
    return best


class _Items:
    """Pieces of test items, filed by the hash of their first bytes."""

    def __init__(self, items: list[tuple[int, str]]):
        data, offsets = tb.text_bytes(pc.utf8_lower(pa.array([text for _, text in items], pa.string())))
        plain, bounds = normalise(data, offsets)
        self.items, pieces, short = [], [], defaultdict(list)
        for (number, _), s, e in zip(items, bounds.tolist(), bounds[1:].tolist()):
            text = plain[s:e].tobytes().strip()
            if len(text) < LEAST_ITEM:
                if text.count(b" ") + 1 >= LEAST_WORDS:
                    short[len(text)].append((number, text))
                continue
            budget = len(text) // BYTES_PER_EDIT - 1
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 1)]
            pieces += [(len(self.items), at, text[at:at + BYTES_PER_EDIT]) for at in cuts]
            self.items.append((number, text, budget))
        raw = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8)
        where = np.arange(len(pieces)) * BYTES_PER_EDIT
        hashes = tb.SubstringHash(raw).of(where, where + BYTES_PER_EDIT)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.pieces = [pieces[k][:2] for k in order.tolist()]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.hashes >> np.uint64(44)] = True
        #: For each length, hashes of the short items in order, and the items.
        self.short = {}
        for size, found in short.items():
            where = np.arange(len(found)) * size
            hashes = tb.SubstringHash(np.frombuffer(b"".join(t for _, t in found), np.uint8)).of(where, where + size)
            order = np.argsort(hashes)
            self.short[size] = hashes[order], np.array([n for n, _ in found])[order]

    def search_short(self, plain: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, 0) of each short item that stands in a text as whole words."""
        if not self.short or not len(plain):
            return
        starts, ends, first = tb.words(plain, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        closes = np.zeros(len(plain) + LEAST_ITEM + 1, bool)
        closes[ends] = True
        hashes = tb.SubstringHash(plain)
        for size, (known, numbers) in self.short.items():
            at = np.flatnonzero(closes[starts + size] & (starts + size <= offsets[1:][text]))
            own = hashes.of(starts[at], starts[at] + size)
            low, high = np.searchsorted(known, own), np.searchsorted(known, own, "right")
            hits = np.flatnonzero(high > low)
            found = {(int(text[at[k]]), int(n)) for k in hits for n in numbers[low[k]:high[k]]}
            yield from ((t, n, 0) for t, n in sorted(found))

    def search(self, plain: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) of each item that a text holds."""
        if len(plain) < BYTES_PER_EDIT or not self.pieces:
            return
        windows = tb.SubstringHash(plain).windows(BYTES_PER_EDIT)
        at = np.flatnonzero(self.likely[windows >> np.uint64(44)])
        low = np.searchsorted(self.hashes, windows[at])
        high = np.searchsorted(self.hashes, windows[at], "right")
        hit = high > low
        at, low, high = at[hit], low[hit].tolist(), high[hit].tolist()
        text = np.searchsorted(offsets, at, "right") - 1
        best: dict[tuple[int, int], int] = {}
        tried = set()
        for t, a, s, e in zip(text.tolist(), at.tolist(), low, high):
            for item, offset in self.pieces[s:e]:
                number, pattern, budget = self.items[item]
                # Pieces of one passage point to nearly the same start.
                place = t, item, (a - offset) // (budget + 1)
                if best.get((t, item)) == 0 or place in tried:
                    continue
                tried.add(place)
                start = max(int(offsets[t]), a - offset - budget)
                stop = min(int(offsets[t + 1]), a - offset + len(pattern) + budget)
                distance, _ = myers_distance(pattern, plain[start:stop].tobytes())
                if distance <= min(budget, best.get((t, item), budget)):
                    best[t, item] = distance
        for (t, item), distance in best.items():
            yield t, self.items[item][0], distance


def _search(items: list[tuple[int, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _Items(items)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            data, offsets = tb.text_bytes(pc.utf8_lower(batch.column(1)))
            rows = []
            for i, j in tb.chunks(offsets):
                plain, bounds = normalise(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                rows += [(ids[i + t], item, edits) for t, item, edits in wanted.search(plain, bounds)]
                rows += [(ids[i + t], item, edits) for t, item, edits in wanted.search_short(plain, bounds)]
            columns = list(zip(*rows)) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "item", "edits"])

    return run


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and test item that it holds: ``id_col``,
    ``item_col`` and edits, the distance of the closest passage.

    Items are searched for ITEMS_PER_PASS at a time, so that what each task
    holds of them is bounded; every pass reads all documents. Items of fewer
    than LEAST_ITEM bytes must stand in a text word for word; null ones and those
    of fewer than LEAST_WORDS words are skipped. Null and empty texts hold none. Ids may be null; rows
    that repeat an id are searched one by one. Further columns are ignored."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found, items = None, []

    def search(part: list[tuple[int, str]], before: DataFrame | None) -> DataFrame:
        now = source.mapInArrow(_search(part), "id long, item long, edits long")
        return now if before is None else before.unionByName(now)

    rows = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col)).filter(F.col(item_text_col).isNotNull())
    for row in rows.toLocalIterator():
        items.append(tuple(row))
        if len(items) == ITEMS_PER_PASS:
            found, items = search(items, found), []
    if items or found is None:
        found = search(items, found)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` in all ``documents``."""
    return find_benchmark_items(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
