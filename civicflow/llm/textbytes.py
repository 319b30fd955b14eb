"""Vectorised work on the UTF-8 bytes of a batch of texts.

A batch of texts is one byte buffer plus offsets, as Arrow stores it, so the
helpers below run over millions of bytes per NumPy call and never build a
Python string per word. Hashes are polynomial prefix sums modulo 2**64 over a
fixed random byte table, finished by a mixing step: the hash of any substring
costs one subtraction once the prefix sums exist.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of rows that Spark hands to Python at a time, unless the session
#: sets its own. A task holds several copies of them, outside Spark's heap.
BATCH_BYTES = 4 << 20

#: Bytes handled by one NumPy pass; bounds the scratch arrays of a task.
CHUNK_BYTES = 1 << 18

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)

#: Space and the control characters tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Lower-case letters, digits and bytes beyond ASCII stay; all else parts words.
PLAIN = np.where((np.arange(256) >= 128) | np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789")), np.arange(256), 0x20).astype(np.uint8)
PLAIN[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def limit_batches(spark: SparkSession) -> None:
    """Bound batches by bytes rather than by rows for the rest of the session,
    so that long texts need no more memory than short ones."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary Arrow column; a null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges [i, j) of at most ``limit`` bytes, or of one
    longer text. After the last one, Arrow gives back the memory that it keeps
    for later use: Python processes outlive their tasks, and would hold the
    most that any step ever took."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)
    pa.default_memory_pool().release_unused()


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 2), base, _U)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


class SubstringHash:
    """64-bit hashes of arbitrary substrings of one byte buffer."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, _U)
        np.cumsum(_TABLE[data] * _power(_BASE, n), out=self._sums[1:])
        self._inverse = _power(pow(_BASE, -1, 1 << 64), n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of ``width`` bytes."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without white space) of all texts,
    and for each text the number of words before it (length texts + 1)."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every text, as sorted 64-bit hashes, and the
    offsets of each text's set. Letters A-Z are lower-cased. A text of fewer
    words than ``size`` has its whole word sequence as its only shingle; a
    text without words has none."""
    starts, ends, first = words(data, offsets)
    h = SubstringHash(LOWER[data]).of(starts, ends)
    count = np.diff(first)
    full = np.maximum(count - size + 1, 0)
    total = int(full.sum())
    bounds = np.concatenate(([0], np.cumsum(full)))
    at = np.arange(total) + np.repeat(first[:-1] - bounds[:-1], full)
    out = np.zeros(total, _U)
    for k in range(size):
        out = mix(out + h[at + k]) if k else h[at]
    owner = np.repeat(np.arange(len(count)), full)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = np.full(len(short), 0x5851F42D4C957F2D, _U)
        for k in range(size - 1):
            more = count[short] > k
            whole[more] = mix(whole[more] + h[first[short[more]] + k] + _U(k + 1))
        out, owner = np.concatenate((out, whole)), np.concatenate((owner, short))
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    if len(out):
        keep = np.concatenate(([True], (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])))
        out, owner = out[keep], owner[keep]
    return out, np.searchsorted(owner, np.arange(len(count) + 1))
