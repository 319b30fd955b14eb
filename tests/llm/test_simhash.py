"""SimHash groups against comparing every pair, on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import simhash


def crowd(rng, centres, size, flips):
    """Fingerprints around some centres, each differing from its centre in a few bits."""
    out = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(size):
            out.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(flips + 1))))
    return sorted(out)


def groups(prints):
    """The smallest place that each print is connected to, by comparing all pairs."""
    values = np.array(prints, np.uint64)
    label = np.arange(len(prints))
    close = np.bitwise_count(values[:, None] ^ values) <= 4
    while True:
        new = np.where(close, label, len(prints)).min(axis=1)
        if (new == label).all():
            return label.tolist()
        label = new


def test_tree_connects_what_is_close():
    rng = random.Random(1)
    for centres, size, flips in [(900, 1, 0), (40, 40, 6), (2, 900, 10), (1, 1500, 5)]:
        prints = crowd(rng, centres, size, flips)
        a, b = simhash.search_tree(np.array(prints, np.uint64).view(np.int64))
        assert simhash._roots(len(prints), a, b).tolist() == groups(prints)


@pytest.mark.parametrize("most", [100, 1 << 15])
def test_forest_finds_every_link(spark, most):
    """Also when crowded trees are parted over several passes."""
    rng = random.Random(2)
    prints = crowd(rng, 300, 4, 7) + crowd(rng, 3, 500, 9)
    prints = sorted(set(prints) | {p ^ 0b1111 << 7 * k for k, p in enumerate(prints[:9])})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame(list(zip(signed, range(len(prints)))), "print long, id long")
    links = simhash.link_prints(table, most).toPandas()
    assert simhash._roots(len(prints), links.u.to_numpy(), links.v.to_numpy()).tolist() == groups(prints)


def test_fingerprint_takes_the_majority_of_shingle_hashes(spark):
    texts = ["One two\tthree FOUR five four", "a b", "Été  à la", "x", "the same the same the same the same the same", "long " * 70000 + "end"]
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [r.h for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()]
        assert simhash.simhash(text) == sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_documents(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(2, 300))]
        texts.append(" ".join(words))
        for _ in range(4):
            edited = list(words)
            edited[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(edited))
    texts += texts[:20] + [None, "", " \n"]
    rows = [(5 * k + 3, t, "clash", k) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, tree int")
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    rows.sort()
    prints = [simhash.simhash(t) for _, t, _, _ in rows]
    assert [got[r[0]].fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [got[r[0]].component_id for r in rows] == [rows[k][0] for k in groups(prints)]


def test_repeated_and_missing_ids(spark):
    rows = [(None, "only here"), (None, "a b c"), (8, "a b c"), (8, "a b c"), (8, "x y z"), (5, "x y z")]
    got = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r.doc_id), r.component_id) for r in got.filter("component_id is not null").collect()) == [
        ("5", 5), ("8", 5), ("8", 8), ("8", 8), ("None", 8)
    ]
    assert got.count() == 6
    assert simhash.simhash_groups(got.select("doc_id", F.lit("").alias("text")).limit(0)).count() == 0
