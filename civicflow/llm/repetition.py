"""Find passages that loop, and cut them down to one turn.

A run is a stretch of words that repeats itself with some period for at least
four turns: "ha ha ha ha ha ha", or a paragraph that a broken generator printed
over and over. Neither end can be extended without breaking the period.

Runs are diagonals of the table that compares a text with itself: at lag q, a
word matches the one q words earlier. Only few cells are ever looked at. Words
are taken in groups of 1, 2, 4, ... ; each group raises the length of one lag,
that to its nearest earlier occurrence, and a lag of more than half the group's
size and at most that size is active. Inside a run, that nearest occurrence is
always exactly one period back, so the active diagonals are the runs, and one
is emitted as soon as its lag changes. Groups that occur once in their text
take no part in longer ones. The work grows with n log n for n words, also in a
text that is a single word n times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm import textbytes as tb

#: A run has at least so many words and so many turns.
LEAST_WORDS = 6
LEAST_TURNS = 4

_U = np.uint64
_RUNS = "array<struct<start: long, length: long, period: long>>"


def periodic_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, in this order, for texts whose
    word hashes stand one after another in ``words``. ``first`` holds where
    each text starts, and the end."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    group = tb.mix(words + text.astype(_U) * _U(0x9E3779B97F4A7C15))
    at, size, found = np.arange(len(words)), 1, []
    while len(at):
        value = group[at]
        order = np.argsort(value, kind="stable")
        value, place = value[order], at[order]
        again = np.flatnonzero(value[1:] == value[:-1])
        lag = place[again + 1] - place[again]
        active = (2 * lag > size) & (lag <= size)
        found.append(_diagonals(place[again[active] + 1], lag[active], size))

        repeated = np.zeros(len(words) + 1, bool)
        repeated[place[again]] = repeated[place[again + 1]] = True
        at = np.flatnonzero(repeated)
        at = at[at + 2 * size <= end[at]]
        at = at[repeated[at + size]]
        group[at] = tb.mix(group[at] * _U(3) + group[at + size])
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _diagonals(place: np.ndarray, lag: np.ndarray, size: int) -> np.ndarray:
    """Runs among groups of ``size`` words, each at a place and with the lag
    that it raises: neighbours of one lag form a diagonal."""
    order = np.argsort(place)
    place, lag = place[order], lag[order]
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 1) | (np.diff(lag) != 0)))[:len(place)])
    count = np.diff(np.append(starts, len(place)))
    period = lag[starts]
    length = count + size - 1 + period
    long = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
    return np.stack((place[starts] - period, length, period), axis=1)[long]


def _collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of the kept words of each text, joined by one space."""
    before = np.concatenate(([0], np.cumsum(kept)))
    number = before[first]
    starts, ends = starts[kept], ends[kept]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    solid = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    # White space stands before every word but the first of a text.
    joined = np.ones(len(starts), bool)
    joined[number[:-1][np.diff(number) > 0]] = False
    space = starts[joined] - 1
    solid[space] = True
    out = data.copy()
    out[space] = 0x20
    sizes = np.concatenate(([0], np.cumsum(ends - starts + joined)))
    return out[solid], sizes[number]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, n_words, runs, collapsed)."""
    for batch in batches:
        every, bounds = tb.text_bytes(batch.column(1))
        for i, j in tb.chunks(bounds):
            data, offsets = every[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
            starts, ends, first = tb.words(data, offsets)
            runs = periodic_runs(tb.SubstringHash(data).of(starts, ends), first)
            # Words after a run's first turn go.
            turns = np.zeros(len(starts) + 1, np.int64)
            np.add.at(turns, runs[:, 0] + runs[:, 2], 1)
            np.add.at(turns, runs[:, 0] + runs[:, 1], -1)
            rest, sizes = _collapse(data, starts, ends, np.cumsum(turns[:-1]) == 0, first)
            # Words are counted from the start of their text.
            own = np.searchsorted(runs[:, 0], first)
            numbers = runs[:, 0] - np.repeat(first[:-1], np.diff(own))
            fields = [pa.array(c) for c in (numbers, runs[:, 1], runs[:, 2])]
            listed = pa.ListArray.from_arrays(
                pa.array(own, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            )
            text = pa.StringArray.from_buffers(j - i, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(rest))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, j - i), pa.array(np.diff(first)), listed, text],
                ["id", "n_words", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, n_words, runs (start as a word number from 0,
    length in words and period of each, by start, then period) and collapsed:
    the words left when each run keeps its first turn only, joined by one space.

    Words are what stands between spaces, tabs and line breaks, and are
    compared as they are. A null or empty text has no words. Rows are judged
    alone, so null and repeated ids make no difference, and further columns of
    ``docs`` are ignored."""
    tb.limit_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = source.mapInArrow(_search, f"id long, n_words long, runs {_RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``collapse_runs`` finds, in short: per row n_runs; start, length,
    period and exponent_milli (thousandths of turns, cut off) of the run with
    most turns, the first of equal ones, or nulls; and SHA-256 digests of the
    list of runs, one line each, and of the collapsed text."""
    more = lambda best, run: best.isNull() | (run.length * best.period > best.length * run.period)
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", nothing, lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (
        collapse_runs(docs, id_col, text_col)
        .withColumn("best", best)
        .select(
            id_col,
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
