"""Find licence notices in documents.

Each line, each paragraph and each whole text is compared with licence
templates by the Dice coefficient of their sets of word bigrams, on text whose
case and punctuation don't count. Two sets of very different size cannot reach
the threshold, so most templates are ruled out by size alone, and most passages
by how few of their bigrams any template has. Elsewhere, in the middle of a line
or across the lines of a comment, windows as long as a template are compared with
it, at places where enough of its bigrams stand together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import textbytes as tb
from civicflow.llm.licence_templates import TEMPLATES

LEAST_DICE = 0.8

def bigrams(plain: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word bigrams of each passage, and the passage of each."""
    starts, ends, first = tb.words(plain, offsets)
    word = tb.SubstringHash(plain).of(starts, ends)
    passage = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pair = passage[1:] == passage[:-1]
    return tb.mix(word[:-1] + tb.mix(word[1:]))[pair], passage[1:][pair]


class _Templates:
    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        data, offsets = tb.text_bytes(pa.array([text for _, text in templates], pa.string()))
        pairs, owner = bigrams(tb.PLAIN[data], offsets)
        self.sets = [np.unique(pairs[owner == k]) for k in range(len(templates))]
        self.all = np.unique(pairs)

    def windows(self, plain: np.ndarray, offsets: np.ndarray, least: float) -> Iterator[tuple[float, str, int, int]]:
        """(Dice coefficient, licence, start, end) of every window that reads
        like a template and is as long, by bytes of ``plain``."""
        starts, ends, first = tb.words(plain, offsets)
        pairs, text = bigrams(plain, offsets)
        if not len(pairs):
            return
        place = np.minimum(np.searchsorted(self.all, pairs), len(self.all) - 1)
        hits = np.flatnonzero(self.all[place] == pairs)
        # The word that each bigram starts with.
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        word = np.flatnonzero(owner[:-1] == owner[1:])
        for name, own in zip(self.names, self.sets):
            size = len(own)
            at = hits[np.isin(pairs[hits], own, assume_unique=False)]
            if not len(at):
                continue
            close = np.searchsorted(at, at + size) - np.arange(len(at)) >= least * size
            for s in at[close].tolist():
                e = min(s + size, int(np.searchsorted(text, text[s], "right")))
                window = np.unique(pairs[s:e])
                dice = 2 * len(np.intersect1d(window, own, assume_unique=True)) / (len(window) + size)
                if dice >= least:
                    yield dice, name, int(starts[word[s]]), int(ends[word[e - 1] + 1])

    def matches(self, plain: np.ndarray, offsets: np.ndarray, least: float) -> Iterator[tuple[int, str, float]]:
        """(passage, licence, Dice coefficient) of the best template for each
        passage that has one."""
        pairs, passage = bigrams(plain, offsets)
        if not len(pairs):
            return
        at = np.minimum(np.searchsorted(self.all, pairs), len(self.all) - 1)
        known = np.bincount(passage[self.all[at] == pairs], minlength=len(offsets) - 1)
        # 2 * shared / (a + b) >= least leaves b between a * bound and a / bound,
        # and shared >= bound times the larger set. Repeated bigrams only make
        # this laxer.
        bound = least / (2 - least)
        edges = np.searchsorted(passage, np.arange(len(offsets)))
        for k in np.flatnonzero(known >= bound * min(map(len, self.sets))):
            own = np.unique(pairs[edges[k]:edges[k + 1]])
            if known[k] < bound * len(own):
                continue
            best = max(
                ((2 * len(np.intersect1d(own, other, assume_unique=True)) / (len(own) + len(other)), name)
                 for name, other in zip(self.names, self.sets) if bound * len(own) <= len(other) <= len(own) / bound),
                default=(0, ""),
            )
            if best[0] >= least:
                yield int(k), best[1], float(best[0])


def _scan(templates: Sequence[tuple[str, str]], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        licences = _Templates(templates)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            data, offsets = tb.text_bytes(batch.column(1))
            rows = []
            for i, j in tb.chunks(offsets):
                own, texts = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                plain = tb.PLAIN[own]
                breaks = np.flatnonzero(own == ord("\n")) + 1
                blank = breaks[1:][np.diff(breaks) == 1]
                seen = set()
                for unit, cuts in (("line", breaks), ("paragraph", blank), ("text", breaks[:0])):
                    bounds = np.union1d(texts, cuts)
                    for k, name, dice in licences.matches(plain, bounds, least):
                        where = int(bounds[k]), int(bounds[k + 1])
                        if where in seen:
                            continue  # a text of one line, say
                        seen.add(where)
                        text = int(np.searchsorted(texts, where[0], "right")) - 1
                        rows.append((ids[i + text], name, dice, unit, where[0] - int(texts[text]), where[1] - int(texts[text])))
                # Of windows that overlap, the best one counts, and none where a
                # whole passage was found.
                taken = np.zeros(len(plain), bool)
                for s, e in seen:
                    taken[s:e] = True
                for dice, name, s, e in sorted(licences.windows(plain, texts, least), key=lambda w: (-w[0], w[2] - w[3], w[2])):
                    if taken[s:e].any():
                        continue
                    taken[s:e] = True
                    text = int(np.searchsorted(texts, s, "right")) - 1
                    rows.append((ids[i + text], name, dice, "words", s - int(texts[text]), e - int(texts[text])))
            columns = list(zip(*rows)) if rows else [()] * 6
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "licence", "dice", "unit", "start", "end"]
            )

    return run


def find_licences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    templates: Sequence[tuple[str, str]] = tuple(TEMPLATES), least: float = LEAST_DICE,
) -> DataFrame:
    """One row per passage that reads like a licence: ``id_col``, licence,
    dice, unit (line, paragraph, text, or words for a part of them) and the passage's bytes, start to
    end. A null or empty text has none, nor has a passage of one word. Ids may
    be null or repeat. Further columns of ``docs`` are ignored."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(
        _scan(templates, least), "id long, licence string, dice double, unit string, start long, end long"
    ).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
