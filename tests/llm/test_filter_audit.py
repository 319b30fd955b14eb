"""The filter audit against filters applied one after another."""

import random
import re
from itertools import permutations

import numpy as np
import pytest

from civicflow.llm import filter_audit


def test_positional_popcount():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 7, 1000):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        expected = [int(sum(int(w) >> k & 1 for w in words)) for k in range(32)]
        assert filter_audit.positional_popcount(words).tolist() == expected


def text(rng):
    words = [rng.choice(["the", "river", "Mill", "GREY", "été", "is"]) + str(rng.randrange(rng.choice([5, 400]))) for _ in range(rng.randrange(80, 130))]
    return " ".join(words) + rng.choice(["", "", " 5%", " A&B"])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(3)
    texts = [text(rng) for _ in range(120)]
    texts += texts[:30] + [None, "", "", "word", "ONE TWO", "ß " * 300]
    rows = [(7 * k % 1009, t, [None, "", "en", "de"][k % 4], "clash", k) for k, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("audit"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string, first int")
    docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows[::2]]
    spark.createDataFrame(labels + labels[:5], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, {i: (q == 1, t == 1) for i, q, t in labels}


def fails(id_, body, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", body)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", body)) > 10 * len(body),
        "D": bool(re.search("[#$%&*|]", body)),
        "E": any(r[0] < id_ and (r[1] or "") == body for r in rows),
    }


def test_audit_equals_filters_in_turn(spark, tables):
    folder, rows, labels = tables
    judged = [(r[2] or "", fails(r[0], r[1] or "", rows), *labels.get(r[0], (False, False))) for r in rows]
    expected, totals = {}, {}
    for part in {"", "en", "de"}:
        for order in map("".join, permutations("ABCDE")):
            left = [j for j in judged if j[0] == part]
            for step, name in enumerate(order, 1):
                gone = [j for j in left if j[1][name]]
                left = [j for j in left if not j[1][name]]
                every = [j for j in judged if j[0] == part and j[1][name]]
                alone = [j for j in every if sum(j[1].values()) == 1]
                totals[part, name] = totals.get((part, name), 0) + len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), len(every) - len(gone), len(alone), sum(j[2] for j in gone), sum(j[3] for j in gone)
                )
    got = filter_audit.document_filter_audit(spark, folder).collect()
    assert len(got) == len(expected) == 3 * 120 * 5
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == expected
    assert all(r.shapley == totals[r.part, r.filter_order[r.step - 1]] for r in got)


def test_rows_without_id_or_sharing_one(spark):
    rows = [(None, "same"), (4, "same"), (4, "same"), (9, "same"), (None, "other"), (4, "third")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string")
    got = filter_audit.judge_documents(docs).groupBy("E").count().collect()
    assert {r.E: r["count"] for r in got} == {True: 2, False: 4}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    survivors = filter_audit.subset_survivors(filter_audit.judge_documents(docs), list("ABCDE"), "part")
    assert filter_audit.filter_orders(survivors, list("ABCDE")).count() == 0


def test_fewer_filters(spark):
    judged = spark.createDataFrame([("x", True, False), ("x", True, True), ("x", None, False)], "p string, long_ boolean, rare boolean")
    names = ["long_", "rare"]
    got = filter_audit.filter_orders(filter_audit.subset_survivors(judged, names, "p"), names).collect()
    assert {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in got} == {
        ("long_rare", 1): (1, 2, 0, 1, 3), ("long_rare", 2): (1, 0, 1, 0, 1), ("rarelong_", 1): (2, 1, 0, 0, 1), ("rarelong_", 2): (1, 1, 1, 1, 3),
    }
