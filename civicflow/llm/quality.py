"""Judge documents by how well a language model of trusted text predicts them.

The model is an interpolated modified Kneser-Ney model of four characters. All
its counts come from the whole trusted part of the corpus: occurrences of each
sequence, and for shorter ones the number of characters they follow. No
characters are folded together, so the tables grow with the variety of the text;
they stay distributed, and nothing of them passes through one place.

Documents meet the counts in joins. The distinct sequences of the corpus are
joined with the counts of every length, which gives each its probability. Then
every document's own sequences, summed in blocks of documents, are joined with
those by their first three characters, and what they add up to is the document's
perplexity.

A document is rejected when its perplexity exceeds a quantile of the trusted
documents in its language, with some room above it, or when one of its passages
has words typical of documents labelled as toxic.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import textbytes as tb
from civicflow.llm import toxicity as tx
from civicflow.session import materialize

ORDER = 4
#: Characters are UTF-16 units, so that four of them fill a long.
UNIT_BITS = 16
CHARACTERS = 1 << UNIT_BITS

#: Documents above this quantile of the trusted ones in their language, times
#: ROOM in perplexity, are rejected.
QUANTILE = 0.99
ROOM = 1.1
#: A short text's mean is drawn to its language's by as many characters.
PRIOR_CHARACTERS = 100

#: Different sequences of single documents that a block holds. Larger blocks
#: send a sequence less often, but take more memory.
BLOCK_SEQUENCES = 1_000_000
#: Texts in a block, at most.
BLOCK_TEXTS = 1 << 12
#: Each part of the sequences adds one number for every document.
PARTS = 64
#: Lists of texts are compressed from so many bytes on.
LONG_LIST = 100
#: Logarithms are kept as whole numbers of this size: their sums are exact and
#: don't depend on the order of the rows.
STEP = 1e-5
#: A character and the cost of it share a long.
COST_BITS = 40


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four-character sequence that ends at each character of valid UTF-8
    texts, and the texts' offsets in characters. A text starts after a space."""
    units = np.frombuffer(data.tobytes().decode().encode("utf-16-le"), "<u2")
    size = ((data & 0xC0) != 0x80).astype(np.int8) + (data >= 0xF0)
    offsets = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))[offsets]
    place = np.arange(len(units)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = units.astype(np.uint64)
    for back in range(1, ORDER):
        before = np.full(len(units), ord(" "), np.uint64)
        before[back:] = units[:-back]
        before[place < back] = ord(" ")
        out |= before << np.uint64(UNIT_BITS * back)
    return out.view(np.int64), offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to (gram, n), summed over some of them at a time."""
    held: list[pa.Table] = []

    def summed() -> pa.Table:
        return pa.concat_tables(held).group_by("gram", use_threads=False).aggregate([("n", "sum")]).rename_columns(["gram", "n"])

    for batch in batches:
        data, offsets = tb.text_bytes(batch.column(0))
        for i, j in tb.chunks(offsets):
            grams, _ = sequences(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            counts = pc.value_counts(pa.array(grams))
            held.append(pa.table({"gram": counts.field(0), "n": counts.field(1)}))
            if sum(map(len, held)) > 500_000:
                held = [summed()]
                if len(held[0]) > 250_000:
                    yield from held.pop().to_batches()
    if held:
        yield from summed().to_batches()


def _count_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_count`` for packed texts. Both steps run in one Python process: a
    second one for each task would hold as much memory again, also in idle
    times."""
    expand = zstandard.ZstdDecompressor().decompress

    def texts() -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for packed in itertools.chain.from_iterable(batch.column(0) for batch in batches):
            held.append(expand(packed.as_py()))
            size += len(held[-1])
            if size >= tb.BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["text"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["text"])

    return _count(texts())


def _pack(wanted: np.ndarray) -> Callable:
    """Compress the texts whose place is marked in the bits ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((wanted[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)))
            packed = [squeeze(x) for x in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "packed"])

    return run


def _labelled(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Packed texts of the ids in ``marks``, with their marks. A bitmap of
    hashed ids, of at most 16 MB, spares most other texts the way to the join."""
    bits = 1 << min(max((16 * marks.count()).bit_length(), 15), 27)
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    maps = marks.select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits")
    )
    wanted = np.zeros((bits >> 15, 4096), np.uint8)
    for part, found in zip(*(c.to_pylist() for c in maps.toArrow().columns)):
        wanted[part] = np.frombuffer(found, np.uint8)
    packed = texts.select("id", "text", place.alias("place")).mapInArrow(_pack(wanted.ravel()), "id long, packed binary")
    return packed.join(marks.hint("merge"), "id").drop("id")


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts of sequences seen once, twice and more."""
    seen = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)]).first()
    n1, n2, n3, n4 = (x or 0 for x in seen)
    if not all((n1, n2, n3, n4)):
        return [0.5, 0.75, 0.9]  # too little text to estimate them
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), k) for k, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1)]


def _last(gram: str, length: int) -> Column:
    """The last ``length`` characters of a sequence."""
    return F.col(gram) if length == ORDER else F.col(gram).bitwiseAND(F.lit((1 << UNIT_BITS * length) - 1))


def kneser_ney(grams: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """From counts (gram, n) of the longest sequences, for each length from one
    character up: (gram, own), the discounted share of a sequence in its
    context, and (context, rest), the share a context leaves to the next shorter
    one."""
    orders = []
    for length in range(ORDER, 0, -1):
        if length < ORDER:  # how many characters precede a sequence
            grams = materialize(grams.groupBy(_last("gram", length).alias("gram")).agg(F.count("*").alias("n")), "quality")
        one, two, more = _discounts(grams)
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        sized = grams.select("gram", "n", discount.alias("d"), F.shiftrightunsigned("gram", UNIT_BITS).alias("context"))
        contexts = materialize(sized.groupBy("context").agg(F.sum("n").alias("total"), F.sum("d").alias("left")), "quality")
        own = sized.join(contexts, "context").select("gram", ((F.col("n") - F.col("d")) / F.col("total")).alias("own"))
        orders.append((own, contexts.select("context", (F.col("left") / F.col("total")).alias("rest"))))
    return orders[::-1]


def probabilities(grams: DataFrame, orders: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(gram, p): how likely the last character of each of the distinct ``grams``
    is after the others. What a context has not seen is left to shorter ones, at
    last to all characters alike."""
    below = None
    for length, (own, contexts) in enumerate(orders, 1):
        here = grams.select(_last("gram", length).alias("gram")).distinct()
        here = here.withColumn("context", F.shiftrightunsigned("gram", UNIT_BITS)).join(own, "gram", "left").join(contexts, "context", "left")
        if below is None:
            here = here.withColumn("below", F.lit(1 / CHARACTERS))
        else:
            here = here.withColumn("shorter", _last("gram", length - 1)).join(below, "shorter")
        p = F.coalesce("own", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * F.col("below")
        below = here.select(F.col("gram").alias("shorter"), p.alias("below"))
    return below.toDF("gram", "p")


def _write_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 up as bytes of seven bits, the lowest first; all but the
    last of a number have the top bit. Also returns the size of each."""
    size = np.ones(len(values), np.int8)
    for k in range(1, 9):
        more = values >= 1 << 7 * k
        if not more.any():
            break
        size += more
    at = np.cumsum(size, dtype=np.int64) - size
    out = np.empty(int(size.sum(dtype=np.int64)), np.uint8)
    for k in range(size.max(initial=0)):
        more = np.flatnonzero(size > k) if k else slice(None)
        out[at[more] + k] = (values[more] >> 7 * k & 127) | (size[more] > k + 1) * 128
    return out, size


def _read_numbers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers written by ``_write_numbers`` and where each ends."""
    ends = np.flatnonzero(data < 128) + 1
    starts = np.concatenate(([0], ends[:-1]))
    out = (data[starts] & 127).astype(np.int64)
    more = np.flatnonzero(ends - starts > 1)
    k = 1
    while len(more):
        out[more] |= (data[starts[more] + k] & 127).astype(np.int64) << 7 * k
        k += 1
        more = more[ends[more] - starts[more] > k]
    return out, ends


def _squeezed(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Lists of numbers, the long ones compressed. Those end in a byte of 255,
    as no number does."""
    squeeze, data = zstandard.ZstdCompressor(level=1).compress, data.tobytes()
    lists = [data[i:j] for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return pa.array([squeeze(x) + b"\xff" if len(x) >= LONG_LIST else x for x in lists], pa.binary())


def _expanded(lists: pa.Array) -> pa.Array:
    expand = zstandard.ZstdDecompressor().decompress
    return pa.array([expand(x[:-1]) if x and x[-1] == 255 else x for x in lists.to_pylist()], pa.binary())


def _block(
    block: int, grams: list[np.ndarray], texts: list[np.ndarray], counts: list[np.ndarray], about: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Rows (context, block, uses) for all sequences of a block of texts, and one
    row that describes the texts. ``uses`` lists which characters follow a
    context in which texts: the distance from the place before, and how often, up
    to four times a number."""
    names = ["context", "block", "uses", "texts"]
    yield pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.array([block]), pa.array([None], pa.binary()), pa.array([np.concatenate(about, axis=1).tobytes()])], names
    )
    coded = pa.array(np.concatenate(grams)).dictionary_encode()
    grams.clear()
    known = coded.dictionary.to_numpy()
    order = np.argsort(known)
    rank = np.empty(len(known), np.int32)
    rank[order] = np.arange(len(known), dtype=np.int32)
    gram = rank[coded.indices.to_numpy()]
    del coded
    by_gram = np.argsort(gram, kind="stable")  # texts are in order already
    gram, text, count = gram[by_gram], np.concatenate(texts)[by_gram], np.concatenate(counts)[by_gram]
    del by_gram
    known = known[order].view(np.uint64)
    contexts = (known >> np.uint64(UNIT_BITS)).view(np.int64)
    place = ((known & np.uint64(CHARACTERS - 1)).view(np.int64) * BLOCK_TEXTS)[gram] + text
    begins = np.searchsorted(gram, np.flatnonzero(np.diff(contexts, prepend=-1)))
    contexts = contexts[gram[begins]]
    gap = np.diff(place, prepend=0)
    gap[begins] = place[begins]
    times = (count + 3) // 4
    first = np.cumsum(times, dtype=np.int64) - times
    values = np.full(int(times.sum()), 3, np.int64)
    values[first + times - 1] = (count - 1) % 4
    values[first] += gap * 4
    begins = np.append(first[begins], len(values))
    del gram, text, count, place, gap, times, first
    data, size = _write_numbers(values)
    ends = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))[begins]
    rows = pa.RecordBatch.from_arrays([pa.array(contexts), pa.array(np.full(len(contexts), block)), _squeezed(data, ends), pa.nulls(len(contexts), pa.binary())], names)
    for k in range(0, len(contexts), 20_000):
        yield rows.slice(k, 20_000)


def _uses(known: np.ndarray, weights: np.ndarray, limit: int) -> Callable:
    """Texts (text, key) to blocks of about ``limit`` sequences; see ``_block``. A
    block's texts are described by their keys, lengths in characters and
    toxicities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = grams, texts, counts, about = [], [], [], []
        n, block = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = tb.text_bytes(batch.column(0))
            keys = batch.column(1).to_numpy()
            for i, j in ((k, min(k + BLOCK_TEXTS, end)) for begin, end in tb.chunks(offsets) for k in range(begin, end, BLOCK_TEXTS)):
                if n + j - i > BLOCK_TEXTS or sum(map(len, grams)) >= limit:
                    yield from _block(block, *held)
                    n, block = 0, block + 1
                    for column in held:
                        column.clear()
                part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                toxicity = tx.worst_passages(part, at, known, weights)
                every, at = sequences(part, at)
                coded = pa.array(every).dictionary_encode()
                pairs = coded.indices.to_numpy().astype(np.int64) * (j - i) + np.repeat(np.arange(j - i), np.diff(at))
                pairs.sort()
                starts = np.flatnonzero(np.diff(pairs, prepend=-1))
                gram, text = np.divmod(pairs[starts], j - i)
                order = np.argsort(text.astype(np.uint16), kind="stable")
                grams.append(coded.dictionary.to_numpy()[gram[order]])
                texts.append((text[order] + n).astype(np.int32))
                counts.append(np.diff(starts, append=len(pairs))[order].astype(np.int32))
                about.append(np.stack((keys[i:j], np.diff(at), toxicity.view(np.int64))))
                n += j - i
        if n:
            yield from _block(block, *held)

    return run


def _text_costs(uses: pa.Array, costs: pa.Array) -> np.ndarray:
    """Cost of each text of a block, from some of its rows and the sorted costs
    of all characters that follow their contexts."""
    data, offsets = tb.text_bytes(_expanded(uses))
    if not len(data):
        return np.zeros(0)
    values, ends = _read_numbers(data)
    first = np.searchsorted(ends, offsets, "right")
    sizes = np.diff(first)
    place = np.cumsum(values >> 2)
    place -= np.repeat(np.concatenate(([0], place))[first[:-1]], sizes)
    follows = np.repeat(np.arange(len(sizes)) * CHARACTERS, sizes) + place // BLOCK_TEXTS
    begins = np.flatnonzero(np.diff(follows, prepend=-1))
    every = costs.flatten().to_numpy()
    known = np.repeat(np.arange(len(sizes)) * CHARACTERS, costs.value_lengths().fill_null(0).to_numpy()) + (every >> COST_BITS)
    cost = (every & (1 << COST_BITS) - 1)[np.searchsorted(known, follows[begins])]
    return np.bincount(place % BLOCK_TEXTS, ((values & 3) + 1) * np.repeat(cost, np.diff(begins, append=len(values))))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (block, uses, costs, texts), in order of the block, to the cost of
    each text of a block, as far as these rows tell."""
    def row(block: int, sums: np.ndarray | None, texts: bytes | None) -> pa.RecordBatch:
        sums = None if sums is None else _write_numbers(sums.astype(np.int64))[0].tobytes()
        return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sums], pa.binary()), pa.array([texts], pa.binary())], ["block", "sums", "texts"])

    now, sums = None, np.zeros(0)
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        for k in np.flatnonzero(batch.column(3).is_valid().to_numpy(zero_copy_only=False)):
            yield row(blocks[k], None, batch.column(3)[int(k)].as_py())
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        for i, j in zip(starts, np.append(starts[1:], len(blocks))):
            if now is not None and now != blocks[i]:
                yield row(now, sums, None)
                sums = np.zeros(0)
            now = blocks[i]
            more = _text_costs(batch.column(1).slice(i, j - i), batch.column(2).slice(i, j - i))
            if len(more) < len(sums):
                more, sums = sums, more
            more[:len(sums)] += sums
            sums = more
    if now is not None:
        yield row(now, sums, None)


def _whole(parts: pa.Table) -> pa.Table:
    """All rows of one block to (key, n_scored, surprise, toxicity)."""
    texts = next(x for x in parts.column("texts").to_pylist() if x is not None)
    keys, size, toxicity = np.frombuffer(texts, np.int64).reshape(3, -1)
    total = np.zeros(len(keys), np.int64)
    for sums in parts.column("sums").drop_null().to_pylist():
        sums, _ = _read_numbers(np.frombuffer(sums, np.uint8))
        total[:len(sums)] += sums
    return pa.table({"key": keys, "n_scored": size, "surprise": total * STEP / size, "toxicity": toxicity.view(np.float64)})


def score_texts(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_labels: DataFrame | None = None
) -> DataFrame:
    """``docs`` with the columns n_scored (characters), surprise (their mean
    negative log-probability, null for a null or empty text) and toxicity (how
    typical the worst passage is of toxic text, 0 for not at all). ``trusted``
    has the ids of the documents to learn from; if none of them has text, every
    character is as likely as any other. ``toxic_labels`` has ids and whether
    they are toxic; without any, no passage counts as toxic."""
    tb.limit_batches(docs.sparkSession)
    key = F.xxhash64(text_col)
    texts = docs.filter(F.length(text_col) > 0).select(
        F.col(id_col).cast("long").alias("id"), F.make_valid_utf8(F.col(text_col)).alias("text"), key.alias("key")
    )
    marks = trusted.select(F.col(trusted.columns[0]).cast("long").alias("id"), F.lit(True).alias("trusted"), F.lit(None).cast("boolean").alias("toxic"))
    if toxic_labels is not None:
        id_, toxic = toxic_labels.columns[:2]
        marks = marks.unionByName(
            toxic_labels.select(F.col(id_).cast("long").alias("id"), F.lit(False).alias("trusted"), F.col(toxic).cast("boolean").alias("toxic"))
        )
    marks = marks.groupBy("id").agg(F.max("trusted").alias("trusted"), F.max("toxic").alias("toxic"))
    labelled = materialize(_labelled(texts, marks), "quality")
    known, weights = tx.word_weights(labelled.filter("toxic").select("packed"), labelled.filter("not toxic").select("packed"))

    counted = "gram long, n long"
    learned = labelled.filter("trusted").select("packed").mapInArrow(_count_packed, counted)
    orders = kneser_ney(materialize(learned.groupBy("gram").agg(F.sum("n").alias("n")), "quality"))
    grams = materialize(texts.select("text").mapInArrow(_count, counted).select("gram").distinct(), "quality")
    cost = F.round(-F.log("p") / STEP).cast("long") + F.shiftleft(F.col("gram").bitwiseAND(CHARACTERS - 1), COST_BITS)
    costs = probabilities(grams, orders).groupBy(F.shiftrightunsigned("gram", UNIT_BITS).alias("context"))
    costs = materialize(costs.agg(F.sort_array(F.collect_list(cost)).alias("costs")), "quality")

    uses = texts.select("text", "key").mapInArrow(_uses(known, weights, BLOCK_SEQUENCES), "context long, block long, uses binary, texts binary")
    joined = uses.repartition(PARTS, "context").join(costs.repartition(PARTS, "context").hint("merge"), "context", "left")
    sums = joined.select("block", "uses", "costs", "texts").sortWithinPartitions("block").mapInArrow(
        _add_up, "block long, sums binary, texts binary"
    )
    scores = sums.groupBy("block").applyInArrow(_whole, "key long, n_scored long, surprise double, toxicity double")
    # Equal texts have equal scores.
    scores = materialize(scores.dropDuplicates(["key"]).withColumnRenamed("key", "_text_key"), "quality")
    docs = docs.drop("n_scored", "surprise", "toxicity")
    return (
        docs.withColumn("_text_key", key).join(scores.hint("merge"), "_text_key", "left")
        .select(*docs.columns, F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "surprise", F.coalesce("toxicity", F.lit(0.0)).alias("toxicity"))
    )


def classify_quality(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    toxic_labels: DataFrame | None = None,
) -> DataFrame:
    """``docs`` with perplexity (per character), threshold (of its language),
    toxicity (of its worst passage) and accepted, which replace columns of those
    names. ``toxic_labels`` has ids and whether they are toxic.

    Texts without characters have no perplexity and are accepted, as nothing
    speaks against them. A language without trusted documents, null included,
    has the threshold of all trusted ones together."""
    docs = docs.drop("perplexity", "threshold", "accepted")
    scored = score_texts(docs, trusted, id_col, text_col, toxic_labels)
    ids = trusted.select(F.col(trusted.columns[0]).cast("long").alias("_trusted")).distinct()
    sample = materialize(
        scored.select(F.col(id_col).cast("long").alias("_id"), F.col(lang_col).alias("_lang"), "n_scored", "surprise")
        .filter("surprise is not null")
        .join(ids, F.col("_id") == F.col("_trusted"), "left_semi"),
        "quality",
    )

    def drawn(mean: Column) -> Column:
        return (F.col("surprise") * F.col("n_scored") + mean * PRIOR_CHARACTERS) / (F.col("n_scored") + PRIOR_CHARACTERS)

    mean = F.sum(F.col("surprise") * F.col("n_scored")) / F.sum("n_scored")
    # One row for each language.
    means = {r._lang: r.mean for r in sample.groupBy("_lang").agg(mean.alias("mean")).collect() if r._lang is not None}
    overall = sample.agg(mean).first()[0]
    if overall is None:
        overall = float(np.log(CHARACTERS))

    def by_language(lang: Column, values: dict, default: float) -> Column:
        if not values:
            return F.lit(default)
        pairs = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
        return F.coalesce(F.try_element_at(pairs, F.coalesce(lang, F.lit(""))), F.lit(default))

    level = drawn(by_language(F.col("_lang"), means, overall))
    limit = F.percentile_approx("level", QUANTILE, 10_000)
    levels = sample.select("_lang", level.alias("level"))
    limits = {r._lang: r.limit for r in levels.groupBy("_lang").agg(limit.alias("limit")).collect() if r._lang is not None}
    every = levels.agg(limit).first()[0]
    threshold = F.exp(by_language(F.col(lang_col), limits, every if every is not None else float("inf"))) * ROOM
    perplexity = F.exp(drawn(by_language(F.col(lang_col), means, overall)))
    return (
        scored.withColumn("perplexity", perplexity)
        .withColumn("threshold", threshold)
        .withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)) & (F.col("toxicity") < tx.TOXIC))
        .drop("n_scored", "surprise")
    )


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.filter((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")


def toxic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of all labelled documents and whether they are toxic."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", (F.col("toxic") == 1).alias("toxic"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of all ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return classify_quality(docs, trusted_documents(spark, tables_dir), toxic_labels=toxic_labels(spark, tables_dir)).select(
        "doc_id", "lang", "perplexity", "threshold", "toxicity", "accepted"
    )
