"""Looping passages against a search of every lag, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from civicflow.llm import repetition
from civicflow.llm import textbytes as tb


def every_run(words):
    """All runs of a list, lag by lag; of equal stretches the smallest period."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        same = [i >= lag and words[i] == words[i - lag] for i in range(len(words))] + [False]
        since = None
        for i, match in enumerate(same):
            if match and since is None:
                since = i - lag
            elif not match and since is not None:
                if i - since >= max(6, 4 * lag):
                    found.setdefault((since, i - since), lag)
                since = None
    return sorted((start, length, lag) for (start, length), lag in found.items())


def looping_words(rng):
    words = [rng.choice("abc") for _ in range(rng.randrange(60))]
    if words and rng.random() < 0.7:
        a, turn = len(words) // 3, words[:rng.randrange(1, 8)]
        words[a:] = (turn * 60)[:len(words) - a]
    return words


def test_runs_equal_those_of_every_lag():
    rng = random.Random(1)
    for _ in range(400):
        texts = [looping_words(rng) for _ in range(4)]
        first = np.cumsum([0] + [len(t) for t in texts])
        words = tb.mix(np.array([ord(w) for t in texts for w in t], np.uint64))
        expected = [[int(f) + s, n, q] for t, f in zip(texts, first) for s, n, q in every_run(t)]
        assert repetition.periodic_runs(words, first).tolist() == expected


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [rng.choice(["", " ", "\n\t"]) + rng.choice([" ", " \r\n "]).join(looping_words(rng)) for _ in range(80)]
    texts += [None, "", " \n ", "a", "na " * 5, "na " * 6, "é  " * 9, "Ha ha " * 3, "x y z " * 70000, "a b a b a b a b c", "a b a b a b a b c"]
    return [(None if k % 30 == 7 else k // 2, t, "clash") for k, t in enumerate(texts)]


def test_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(
        ((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repetition.collapse_runs(docs).collect()), key=str
    )
    expected = []
    for id_, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words) if len(words) < 1000 else [(0, len(words), 3)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((id_, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(expected, key=str)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a a a a a a a b c b c b c b c b c d"), (2, "plain"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in repetition.run_digests(docs).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 0, 7, 1, 7000)
    assert got[2].n_runs == 0 and got[2].start is None and got[2].exponent_milli is None
    assert got[3].collapsed_sha256 == got[3].runs_sha256 == got[2].runs_sha256
    assert repetition.run_digests(docs.limit(0)).count() == 0
