"""Show how filters of a corpus overlap, whatever order they run in.

With five filters there are 32 subsets that could be applied. Each document
becomes a 32-bit word, the truth table of its survival: bit S is set when it
passes every filter of subset S. Counting how often each bit is set (a
positional popcount) gives the survivors of all subsets at once, and from those
follows what every filter removes at every place of every order. The bits are
counted with carry-save adders: three words of one weight become a sum and a
carry of twice the weight, so whole words are added without unpacking them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import textbytes as tb
from civicflow.session import materialize

#: Filters that fit a survival word.
MOST_FILTERS = 5

#: Conditions under which a document fails the standard filters.
STANDARD = {
    "A": "fewer than 100 words",
    "B": "less than 80% of the words are distinct",
    "C": "more than 10% of the characters are capitals A-Z",
    "D": "holds one of # $ % & * |",
    "E": "an earlier document has the same text",
}

_MARKS = np.isin(np.arange(256), list(b"#$%&*|"))


def survival_words(failed: np.ndarray) -> np.ndarray:
    """Truth table of each document: bit S is set when no filter of subset S
    is among those that it fails, which are the bits of ``failed``."""
    subsets = np.arange(1 << MOST_FILTERS)
    passes = (subsets[:, None] & subsets) == 0
    return (passes.astype(np.uint32) << subsets.astype(np.uint32)).sum(axis=1, dtype=np.uint32)[failed]


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, bits, weight = np.zeros(32, np.int64), np.arange(32, dtype=np.uint32), 0
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate((half ^ c, words[3 * n:]))
        for word in words:
            counts += ((word >> bits) & np.uint32(1)).astype(np.int64) << weight
        words = np.concatenate(carries) if carries else words[:0]
        weight += 1
    return counts


def _count_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, failed, labels) to (part, labels, survivors): one row for each
    part and combination of labels in a batch, with a count for each subset."""
    for batch in batches:
        coded = batch.column(0).dictionary_encode()
        failed, labels = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        group = coded.indices.to_numpy().astype(np.int64) << 32 | labels
        order = np.argsort(group, kind="stable")
        groups, starts = np.unique(group[order], return_index=True)
        words = survival_words(failed[order])
        counts = [positional_popcount(w) for w in np.split(words, starts[1:])] if len(groups) else []
        yield pa.RecordBatch.from_arrays(
            [
                coded.dictionary.take(pa.array(groups >> 32)), pa.array((groups & 0xFFFFFFFF).astype(np.int32)),
                pa.array(counts, pa.list_(pa.int64())),
            ],
            ["part", "labels", "survivors"],
        )


def subset_survivors(judged: DataFrame, filters: Sequence[str], part: str, labels: Sequence[str] = ()) -> DataFrame:
    """Per value of ``part`` and subset of the filters: documents, those that
    survive the subset, and for each label those of them that carry it.

    ``judged`` has a row for each document, with a boolean column for each
    filter (true: the document fails it) and label. Nulls there count as false,
    a null part as the empty string. Bit k of ``subset`` stands for filter k.
    At most five filters."""
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters: {list(filters)}")

    def packed(columns):
        bits = [F.when(F.col(c), F.lit(1 << k)).otherwise(F.lit(0)) for k, c in enumerate(columns)]
        return sum(bits, F.lit(0)).cast("int")

    rows = judged.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), packed(filters), packed(labels))
    counted = rows.mapInArrow(_count_subsets, "part string, labels int, survivors array<long>")
    flat = counted.select("part", "labels", F.posexplode("survivors").alias("subset", "n")).filter(F.col("subset") < 1 << len(filters))
    carry = [F.sum(F.when(F.col("labels").bitwiseAND(1 << k) != 0, F.col("n")).otherwise(0)).alias(c) for k, c in enumerate(labels)]
    return flat.groupBy("part", "subset").agg(F.sum("n").alias("documents"), *carry)


def filter_orders(survivors: DataFrame, filters: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """What each filter does in each order, from ``subset_survivors``.

    Per part, filter_order (names of the filters one after another) and step:
    kept after it, removed by it, redundant (fail it, but were removed before),
    unique_fails (fail no other filter), for each label <label>_lost, the
    removed ones that carry it, and shapley, what the filter removes summed
    over all orders. Every order and step has a row, also where all is zero."""
    n = len(filters)
    orders = list(permutations(range(n)))
    own = np.array(orders).reshape(-1)
    after = np.cumsum(1 << np.array(orders), axis=1).reshape(-1)
    names = np.repeat(["".join(filters[k] for k in o) for o in orders], n)
    steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
    before, alone, every = after - (1 << own), 1 << own, (1 << n) - 1
    fields = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in labels], "shapley"]

    def unfold(batches):
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                table = np.array([list(c.values())[1:] for c in counts], np.int64)
                documents = table[:, 0]
                removed = documents[before] - documents[after]
                columns = [
                    documents[after], removed, documents[0] - documents[alone] - removed, documents[every - alone] - documents[every],
                    *(table[before, k] - table[after, k] for k in range(1, table.shape[1])),
                    np.bincount(own, removed).astype(np.int64)[own],
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(own), pa.string()), pa.array(names), pa.array(steps), *map(pa.array, columns)],
                    ["part", "filter_order", "step", *fields],
                )

    # One row a part, with as many counts as there are subsets.
    tables = survivors.groupBy("part").agg(
        F.array_sort(F.collect_list(F.struct("subset", "documents", *labels))).alias("counts")
    )
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{f}` long" for f in fields)
    return tables.mapInArrow(unfold, schema)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, part, digest, text) to (id, part, digest, failed), with a bit for
    each of the filters A to D."""
    for batch in batches:
        data, offsets = tb.text_bytes(batch.column(3))
        failed = np.zeros(batch.num_rows, np.int32)
        for i, j in tb.chunks(offsets):
            failed[i:j] = _failures(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(failed)], ["id", "part", "digest", "failed"])


def _failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    def per_text(mask):
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])

    starts, ends, first = tb.words(data, offsets)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    word = tb.mix(tb.SubstringHash(data).of(starts, ends) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(word)
    word = word[order]
    fresh = np.ones(len(word), bool)
    fresh[1:] = word[1:] != word[:-1]
    distinct = np.bincount(text[order[fresh]], minlength=len(count))
    characters = per_text((data & 0xC0) != 0x80)
    capitals = per_text((data >= ord("A")) & (data <= ord("Z")))
    conditions = [count < 100, 100 * distinct < 80 * count, 100 * capitals > 10 * characters, per_text(_MARKS[data]) > 0]
    return sum(c.astype(np.int32) << k for k, c in enumerate(conditions))


def judge_documents(docs: DataFrame, part: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, part and the columns A to E, true where the
    document fails that filter of STANDARD.

    A null text is empty. Rows that share id and text are not earlier than
    each other, and rows without id come after all others. Further columns of
    ``docs`` are ignored."""
    tb.limit_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(np.iinfo(np.int64).max)).alias("id"),
        F.col(part).cast("string").alias("part"),
        F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("digest"),
        text.alias("text"),
    )
    judged = materialize(source.mapInArrow(_judge, "id long, part string, digest binary, failed int"), "filters")
    # The first document of each text is looked up by its id as well, so the
    # rows of a text with very many copies spread over all tasks.
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    fails = [(F.col("failed").bitwiseAND(1 << k) != 0).alias(name) for k, name in enumerate("ABCD")]
    return judged.join(first, ["digest", "id"], "left").select("id", "part", *fails, F.col("first").isNull().alias("E"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard filters over all ``documents``, by language, with the good
    and toxic documents of ``labels`` that each one loses."""
    judged = judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = judged.join(labels, "id", "left")
    filters, marks = list(STANDARD), ["good", "toxic"]
    return filter_orders(subset_survivors(rows, filters, "part", marks), filters, marks)
