"""Find passages whose words are typical of toxic text.

A few abusive words hardly change how well a fluent text is predicted, so each
document is judged by its worst passage. What a word says is the logarithm of
how much more often toxic documents use it than others. It counts only if it
stands in several different contexts there, so that copies of one document
don't make its rare words suspicious, and is lowered by two standard errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm import textbytes as tb

PASSAGE_WORDS = 50
#: Different pairs of neighbours that a word needs in toxic documents.
LEAST_CONTEXTS = 5
#: Words less typical than this say nothing.
LEAST_WEIGHT = float(np.log(4))
#: A passage is toxic when its words are so many times likelier in toxic text.
TOXIC = float(np.log(20))


def _plain(data: np.ndarray) -> np.ndarray:
    """Lower-case letters and digits; other marks, also typographic ones, are
    spaces. Latin, Greek and Cyrillic capitals beyond ASCII are lower-cased."""
    out = tb.PLAIN[data]
    lead, tail = data[:-1], data[1:]
    for first, low, high, step, carry in (
        (0xC3, 0x80, 0x9E, 0x20, 0), (0xCE, 0x91, 0x9F, 0x20, 0), (0xCE, 0xA0, 0xA9, -0x20, 1),
        (0xD0, 0x90, 0x9F, 0x20, 0), (0xD0, 0xA0, 0xAF, -0x20, 1),
    ):
        at = np.flatnonzero((lead == first) & (tail >= low) & (tail <= high))
        out[at] = first + carry
        out[at + 1] = data[at + 1].astype(np.int16) + step
    marks = np.flatnonzero(((lead == 0xE2) & (tail == 0x80)) | ((lead == 0xE3) & (tail == 0x80)))
    for k in range(3):
        out[np.minimum(marks + k, len(out) - 1)] = 0x20
    return out


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in their order, and for each text the
    number of words before it. Neighbouring characters of three bytes count as
    words too, as many of their scripts are written without spaces."""
    plain = _plain(data)
    starts, ends, first = tb.words(plain, offsets)
    wide = np.flatnonzero((plain >= 0xE0) & (plain < 0xF0))
    wide = wide[:-1][(np.diff(wide) == 3) & ~np.isin(wide[1:], offsets)]
    if len(wide):
        starts, ends = np.concatenate((starts, wide)), np.concatenate((ends, wide + 6))
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        first = np.searchsorted(starts, offsets)
    return tb.SubstringHash(plain).of(starts, ends), first


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of packed texts, a bounded number of bytes at a time."""
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        data, offsets = tb.text_bytes(pa.array([expand(x) for x in batch.column(0).to_pylist()], pa.binary()))
        for i, j in tb.chunks(offsets):
            yield text_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with a hash of its neighbours."""
    for words, first in _unpacked(batches):
        before, after = np.roll(words, 1), np.roll(words, -1)
        full = first[:-1][np.diff(first) > 0]
        before[full] = after[full - 1] = 0
        around = tb.mix(before + tb.mix(after))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(around.view(np.int64))], ["word", "around"])


def _occurrences(known: np.ndarray) -> Callable:
    """Counts of the ``known`` words by their place, and of all words as -1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(known), np.int64), 0
        for words, _ in _unpacked(batches):
            total += len(words)
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            places, n = np.unique(at[known[at] == words], return_counts=True)
            counts[places] += n
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(places, -1)), pa.array(np.append(counts[places], total))], ["place", "n"]
        )

    return run


def _counted(texts: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int]:
    counts = texts.mapInArrow(_occurrences(known), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    places, n = (counts.column(k).to_numpy() for k in range(2))
    out = np.zeros(len(known), np.int64)
    out[places[places >= 0]] = n[places >= 0]
    return out, int(n[places < 0].sum())


def word_weights(toxic: DataFrame, others: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words typical of ``toxic`` texts, and the weight of
    each. Both frames have one column of packed texts."""
    uses = toxic.mapInArrow(_contexts, "word long, around long").distinct()
    several = uses.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_CONTEXTS).toArrow()
    known, own = several.column(0).to_numpy().view(np.uint64), several.column(1).to_numpy()
    if not len(known):
        return known, np.zeros(0)
    order = np.argsort(known)
    known, own = known[order], own[order]
    (_, all_own), (other, all_other) = _counted(toxic, known), _counted(others, known)
    weights = np.log((own + 0.5) / (all_own + 1)) - np.log((other + 0.5) / (all_other + 1))
    weights -= 2 * np.sqrt(1 / own + 1 / (other + 1))
    typical = weights >= LEAST_WEIGHT
    return known[typical], weights[typical]


def worst_passages(data: np.ndarray, offsets: np.ndarray, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The largest sum of weights in any PASSAGE_WORDS words of each text."""
    worst = np.zeros(len(offsets) - 1)
    if not len(known) or not len(data):
        return worst
    words, first = text_words(data, offsets)
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    hits = np.flatnonzero(known[place] == words)
    text = np.searchsorted(first, hits, "right") - 1
    sums = np.concatenate(([0.0], np.cumsum(weights[place[hits]])))
    begin = np.searchsorted(hits, np.maximum(hits - PASSAGE_WORDS + 1, first[text]))
    np.maximum.at(worst, text, sums[1:] - sums[begin])
    return worst
