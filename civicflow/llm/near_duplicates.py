"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75. The forest keeps several orders of each signature.
Documents sorted in one order share a longer prefix the more similar they are,
so two kinds of candidates suffice:

* each document and its neighbour in every sorted order, if their common
  prefix reaches the forest's smallest depth;
* in dense regions, where many edited copies of one text share a prefix and
  sit next to each other by chance, each document and the hub of its region:
  the document that meets the most others over all orders, which is the text
  that the copies were made from. Documents that the hub does not explain
  choose a new hub, as long as that finds links.

* in regions that stay crowded with documents of different groups, because a
  passage that many hold makes strangers look alike, documents that agree in
  one of their rarest shingles. With all shingles in one order, two documents
  above the threshold agree within the first quarter of each, or they would
  differ in too many. Rare shingles come first, so strangers seldom meet;
* in the same regions, documents whose common part consists of shingles that
  many have. Of those with the same such shingles, all that are similar to any
  are similar to the one with the fewest others, so each is compared with that
  one. Only different sets of such shingles are compared with each other, by
  short marks that show how much two sets differ at least.

All but the comparison of marks grow linearly with the documents, however large
a group of copies is. Every candidate is confirmed on the full shingle sets, and
documents with equal sets are represented by one of them from the start.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicflow.llm import textbytes as tb
from civicflow.llm.minhash import signatures
from civicflow.operators.graph import components
from civicflow.session import materialize

#: Sorted orders of the forest, and the hashes in which two documents must
#: agree to meet in one. A pair at similarity 0.75 is missed by all orders
#: with probability (1 - 0.75**3)**16 = 0.00016.
ORDERS = 16
LEAST_DEPTH = 3
#: Hashes by which an order is sorted; they are shared between the orders.
SORT_DEPTH = 8

SHINGLE_WORDS = 5

#: In crowded regions, documents do not meet one by one through a shingle held
#: by more than this; such shingles are compared as sets.
MANY = 16
#: Documents of a crowd that are looked through together for such shingles, and
#: sets of such shingles that are compared in one go.
_TOGETHER = 4000
#: 64-bit words in the mark of a set.
_MARK_WORDS = 16


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, n_shingles, set_key, signature)."""
    for batch in batches:
        data, offsets = tb.text_bytes(batch.column(1))
        for i, j in tb.chunks(offsets):
            sets, bounds = tb.shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], SHINGLE_WORDS)
            count = np.diff(bounds)
            filled = np.flatnonzero(count)
            keys = np.zeros((j - i, 2), np.uint64)
            if len(filled):
                keys[filled, 0] = np.add.reduceat(tb.mix(sets), bounds[filled])
                keys[filled, 1] = np.add.reduceat(tb.mix(sets ^ np.uint64(0xA5A5A5A5A5A5A5A5)), bounds[filled])
            sketch = signatures(sets, bounds, ORDERS * LEAST_DEPTH)
            some = count > 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(i, j - i),
                    pa.array(count),
                    pa.array([k.tobytes() if s else None for k, s in zip(keys, some)], pa.binary()),
                    pa.array([k.tobytes() if s else None for k, s in zip(sketch, some)], pa.binary()),
                ],
                ["id", "n_shingles", "set_key", "signature"],
            )


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, signature) to one row for each order: (id, region, path). Region
    is the order with the first LEAST_DEPTH hashes, path the next ones."""
    hashes = ORDERS * LEAST_DEPTH
    for batch in batches:
        sketch = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, hashes)
        for order in range(ORDERS):
            turned = np.take(sketch, [(order * LEAST_DEPTH + k) % hashes for k in range(SORT_DEPTH)], axis=1)
            region = np.full(len(sketch), order + 1, np.uint64)
            for k in range(LEAST_DEPTH):
                region = tb.mix(region + turned[:, k])
            path = np.ascontiguousarray(turned[:, LEAST_DEPTH:])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(region.view(np.int64)), pa.array([p.tobytes() for p in path], pa.binary())],
                ["id", "region", "path"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (id, region, piece) to pairs (region, a, b, null) of adjacent
    ids in one region, and the first and last row of the partition, marked
    with its number, from which the pairs across partitions are made."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, regions = np.array(batch.column(0)), np.array(batch.column(1))
        piece = batch.column(2)[0].as_py()
        if last is None:
            yield _row(regions[0], ids[0], None, 2 * piece)
        else:
            ids, regions = np.concatenate(([last[0]], ids)), np.concatenate(([last[1]], regions))
        same = np.flatnonzero(regions[1:] == regions[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(regions[same]), pa.array(ids[same]), pa.array(ids[same + 1]), pa.nulls(len(same), pa.int64())],
            ["region", "a", "b", "edge"],
        )
        last = ids[-1], regions[-1]
    if last is not None:
        yield _row(last[1], last[0], None, 2 * piece + 1)


def _row(region, a, b, edge) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (region, a, b, edge)], ["region", "a", "b", "edge"])


def _neighbour_pairs(branches: DataFrame) -> DataFrame:
    """Pairs (a, b) adjacent in a sorted order and in one region. Sorting by
    range splits even a region that holds most of the documents."""
    ordered = branches.repartitionByRange("region", "path", "id").sortWithinPartitions("region", "path", "id")
    found = materialize(
        ordered.select("id", "region", F.spark_partition_id().cast("long").alias("piece")).mapInArrow(
            _neighbours, "region long, a long, b long, edge long"
        ),
        "forest",
    )
    # Two rows for each partition: small whatever the size of the input.
    edges = found.filter(F.col("edge").isNotNull())
    following = Window.orderBy("edge")
    across = edges.select(
        "region", "a", F.lead("a").over(following).alias("b"), F.lead("region").over(following).alias("r"), "edge"
    ).filter((F.col("edge") % 2 == 1) & (F.col("r") == F.col("region")))
    return found.filter(F.col("edge").isNull()).select("a", "b").unionByName(across.select("a", "b"))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, text_a, text_b) to the pairs (u, v) that are similar enough."""
    for batch in batches:
        sides = []
        for column in (2, 3):
            coded = batch.column(column).dictionary_encode()
            data, offsets = tb.text_bytes(coded.dictionary)
            sets = []
            for i, j in tb.chunks(offsets):
                found, bounds = tb.shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], SHINGLE_WORDS)
                sets += np.split(found, bounds[1:-1])
            sides.append([sets[k] for k in coded.indices.to_pylist()])
        keep = []
        for x, y in zip(*sides):
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= 75 * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(pa.array(keep, pa.bool_()))


def _spread_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (shingle, id, first, weight), with a row of weight 1 for
    each shingle of a document; ``first`` is the number of its shingles by
    which it has to meet all that are similar enough. Where more than MANY of
    the documents at hand have a shingle, one row with their number stands for
    them all, so no shingle's rows crowd one task later."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def rows() -> pa.RecordBatch:
        sets, ids, first = map(np.concatenate, zip(*held))
        held.clear()
        _, example, kind, count = np.unique(sets, return_index=True, return_inverse=True, return_counts=True)
        few = np.flatnonzero(count[kind] <= MANY)
        many = count > MANY
        at = np.concatenate((few, example[many]))
        weight = np.concatenate((np.ones(len(few), np.int64), count[many]))
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (sets[at].view(np.int64), ids[at], first[at], weight)], ["shingle", "id", "first", "weight"]
        )

    documents = size = 0
    for batch in batches:
        data, offsets = tb.text_bytes(batch.column(1))
        for i, j in tb.chunks(offsets):
            sets, bounds = tb.shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], SHINGLE_WORDS)
            count = np.diff(bounds)
            # A quarter of them may be missing from the other document.
            held.append((sets, np.repeat(batch.column(0).to_numpy()[i:j], count), np.repeat(count // 4 + 1, count)))
            documents, size = documents + j - i, size + len(sets)
            if documents >= _TOGETHER or size >= 1 << 20:
                yield rows()
                documents = size = 0
    if held:
        yield rows()


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, id, m), sorted by shingle, to pairs (a, b) of documents in
    different groups that share a shingle which at most MANY have."""
    rest = np.zeros((0, 3), np.int64)
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rest = np.concatenate((rest, np.stack([c.to_numpy() for c in batch.columns], axis=1)))
            cut = np.searchsorted(rest[:, 0], rest[-1, 0]) if len(rest) else 0
        else:
            cut = len(rest)
        rows, rest = rest[:cut], rest[cut:]
        # Of a shingle that many have, only so many rows are of interest.
        rest = rest[:MANY + 1]
        edge = np.flatnonzero(np.concatenate(([True], rows[1:, 0] != rows[:-1, 0])))[:len(rows)]
        size = np.diff(np.append(edge, len(rows)))
        rows = rows[np.repeat((size > 1) & (size <= MANY), size)]
        found, step = [np.zeros((0, 2), np.int64)], 1
        at = np.arange(len(rows))
        while len(at):
            at = at[at + step < len(rows)]
            at = at[rows[at, 0] == rows[at + step, 0]]
            apart = at[rows[at, 2] != rows[at + step, 2]]
            found.append(np.stack((rows[apart, 1], rows[apart + step, 1]), axis=1))
            step += 1
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _rarest_shingles(texts: DataFrame) -> DataFrame:
    """(shingle, id): the shingles by which documents (id, text) meet those
    that are similar enough, without shingles that one or more than MANY
    have. All documents go through their shingles in the same order, from the
    rarest on."""
    spread = texts.select("id", "text").mapInArrow(_spread_shingles, "shingle long, id long, first long, weight long")
    counted = spread.withColumn("held", F.sum("weight").over(Window.partitionBy("shingle"))).filter(F.col("held") <= MANY)
    place = F.row_number().over(Window.partitionBy("id").orderBy("held", "shingle"))
    return (
        counted.select("id", "first", "held", F.when(F.col("held") > 1, F.col("shingle")).alias("shingle"))
        .withColumn("place", place)
        .filter("place <= first and held > 1")
        .select("shingle", "id")
    )


def _crowd_pairs(crowd: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidates among the documents (id, m) of crowded regions."""
    rarest = _rarest_shingles(texts.join(crowd, "id")).join(crowd, "id").select("shingle", "id", "m")
    return rarest.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_meet, "a long, b long").distinct()


def _all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, m, text) to a row (shingle, id, m, n) for each of its n shingles."""
    for batch in batches:
        data, offsets = tb.text_bytes(batch.column(2))
        for i, j in tb.chunks(offsets):
            sets, bounds = tb.shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], SHINGLE_WORDS)
            count = np.diff(bounds)
            ids, groups = (np.repeat(batch.column(k).to_numpy()[i:j], count) for k in range(2))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (sets.view(np.int64), ids, groups, np.repeat(count, count))], ["shingle", "id", "m", "n"]
            )


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the sets in the last column by marks. Each shingle flips one bit,
    so two sets differ in at least as many shingles as their marks in bits."""
    bits = 64 * _MARK_WORDS
    for batch in batches:
        sets = batch.column(batch.num_columns - 1)
        place = (tb.mix(sets.flatten().to_numpy().view(np.uint64)) % np.uint64(bits)).astype(np.int64)
        owner = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        flips = np.bincount(owner * bits + place, minlength=len(sets) * bits).reshape(-1, bits)
        marks = np.packbits((flips & 1).astype(np.uint8), axis=1)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array([m.tobytes() for m in marks], pa.binary())], [*batch.schema.names[:-1], "mark"]
        )


def _near_kinds(rows: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Pairs among the rows (kind, size, own, low, high) whose marks leave it
    open whether they are similar."""
    kind, size, own, low, high = rows.T
    room = size - 6 * own
    words = np.ascontiguousarray(marks.T)
    found = [np.zeros((0, 2), np.int64)]
    for i in range(0, len(rows), 64):
        x, y = slice(i, i + 64), slice(i, None)
        differing = np.zeros((len(kind[x]), len(kind[y])), np.int16)
        for word in words:
            differing += np.bitwise_count(word[x, None] ^ word[y])
        a, b = np.nonzero(7 * differing.astype(np.int64) <= room[x, None] + room[y])
        a, b = a + i, b + i
        apart = (kind[a] != kind[b]) & (np.minimum(low[a], low[b]) < np.maximum(high[a], high[b]))
        found.append(np.stack((kind[a[apart]], kind[b[apart]]), axis=1))
    return np.concatenate(found)


def _compare_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, tile, kind, size, own, low, high, mark), sorted by the first
    two, to the pairs (a, b) of near kinds in each tile."""
    rows, marks = np.zeros((0, 7), np.int64), np.zeros((0, _MARK_WORDS), np.uint64)
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rows = np.concatenate((rows, np.stack([c.to_numpy() for c in batch.columns[:-1]], axis=1)))
            fresh = np.frombuffer(b"".join(batch.column(7).to_pylist()), np.uint64)
            marks = np.concatenate((marks, fresh.reshape(-1, _MARK_WORDS)))
        edges = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        # The last tile may go on in the next batch.
        edges = [0, *edges] if batch is not None else [0, *edges, len(rows)]
        pairs = [_near_kinds(rows[i:j, 2:], marks[i:j]) for i, j in itertools.pairwise(edges)]
        if pairs:
            pairs = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        rows, marks = rows[edges[-1]:], marks[edges[-1]:]


def _meeting_kinds(first: DataFrame) -> DataFrame:
    """Pairs (a, b) of kinds that share a shingle and may be similar. The kinds
    of a very common shingle are dealt into blocks, and each two blocks make a
    tile, so no task has to hold them all."""
    blocks = F.ceil(F.col("kinds") / _TOGETHER)
    own = F.pmod("kind", blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: (blocks == 1) | (k != own))
    tiles = first.withColumn("other", F.explode(others)).select(
        "shingle", (F.least(own, "other") * blocks + F.greatest(own, "other")).alias("tile"),
        "kind", "size", "own", "low", "high", "mark",
    )
    return tiles.repartition("shingle", "tile").sortWithinPartitions("shingle", "tile").mapInArrow(
        _compare_marks, "a long, b long"
    ).distinct()


def _common_pairs(crowd: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidates among documents (id, m) of different groups m that share no
    shingle but those which more than MANY have. One of each group of links is
    enough to connect the documents.

    Such documents share three quarters of their shingles with other groups.
    With ``own`` for the number of the rest, which the two don't share, they are
    similar if their own and differing shingles are at most a third of those
    they share."""
    rows = crowd.join(texts, "id").select("id", "m", "text").mapInArrow(_all_shingles, "shingle long, id long, m long, n long")
    held = rows.groupBy("shingle").agg(F.count("*").alias("held"), F.min("m").alias("low"), F.max("m").alias("high"))
    common = materialize(held.filter((F.col("held") > MANY) & (F.col("low") < F.col("high"))).select("shingle"), "forest")
    sets = rows.join(common, "shingle").groupBy("id", "m", "n").agg(F.sort_array(F.collect_list("shingle")).alias("common"))
    members = materialize(
        sets.withColumn("size", F.size("common").cast("long")).filter("4 * size >= 3 * n")
        .select("id", "m", "common", "size", (F.col("n") - F.col("size")).alias("own"), F.xxhash64("common").alias("kind")),
        "forest",
    )
    kinds = materialize(
        members.groupBy("kind", "size").agg(
            F.min(F.struct("own", "id", "m")).alias("least"), F.min("m").alias("low"), F.max("m").alias("high"),
            F.first("common").alias("common"),
        ),
        "forest",
    )

    # Different sets meet by their rarest shingles, as documents do.
    spread = kinds.select("kind", "size", "least.own", F.explode("common").alias("shingle"))
    sharing = spread.groupBy("shingle").agg(F.count("*").alias("kinds"))
    place = F.row_number().over(Window.partitionBy("kind").orderBy("kinds", "shingle"))
    first = (
        spread.join(sharing, "shingle").withColumn("place", place)
        .filter("kinds > 1 and 4 * (size - place + 1) >= 3 * (size + own)").select("kind", "shingle", "kinds")
    )
    marked = kinds.select("kind", "size", "least.own", "low", "high", "common").mapInArrow(
        _marks, "kind long, size long, own long, low long, high long, mark binary"
    )
    near = materialize(_meeting_kinds(first.join(marked, "kind")), "forest")
    sides = [kinds.select(F.col("kind").alias(k), F.col("common").alias(f"common_{k}"), F.col("least").alias(f"least_{k}")) for k in "ab"]
    both = F.size(F.array_intersect("common_a", "common_b"))
    near = materialize(
        near.join(sides[0], "a").join(sides[1], "b").select(
            "a", "b", "least_a", "least_b", both.alias("both"),
            (F.size("common_a") + F.size("common_b") - 2 * both).alias("differing"),
        ).filter("3 * (least_a.own + least_b.own + differing) <= both"),
        "forest",
    )
    met = kinds.select("kind", "least", F.col("size").alias("both"), F.lit(0).alias("differing"))
    for k, other in ("ab", "ba"):
        met = met.unionByName(near.select(F.col(k).alias("kind"), F.col(f"least_{other}").alias("least"), "both", "differing"))
    return (
        members.select("kind", "id", "m", "own").join(met, "kind")
        .filter("m != least.m and 3 * (own + least.own + differing) <= both")
        .select(F.col("id").alias("a"), F.col("least.id").alias("b"))
    )


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are similar enough. Texts are never broadcast, so that a
    run needs memory and disk in proportion at every size."""
    joined = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return materialize(joined.mapInArrow(_confirm, "u long, v long"), "forest")


def _regrouped(labels: DataFrame, found: DataFrame) -> DataFrame:
    """``labels`` (u, m) once the links ``found`` have joined whole groups."""
    groups = found.join(labels, "u").select("v", F.col("m").alias("a")).join(
        labels.select(F.col("u").alias("v"), F.col("m").alias("b")), "v"
    )
    moved = components(groups.select(F.col("a").alias("u"), F.col("b").alias("v")))
    moved = moved.select(F.col("u").alias("m"), F.col("m").alias("to"))
    return materialize(labels.join(moved, "m", "left").select("u", F.coalesce("to", "m").alias("m")), "forest")


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, n_shingles, component_id (the smallest id
    reachable over links) and kept (whether that is the document itself).

    A null or empty text, or one without words, has no shingles and is linked
    with nothing. Rows with a null id form groups of their own and are kept.
    Rows that repeat an id count as one document each, with that id. Further
    columns of ``docs`` are ignored."""
    tb.limit_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(
        source.mapInArrow(_sketches, "id long, n_shingles long, set_key binary, signature binary"), "forest"
    )
    # One representative for each distinct set: its smallest id.
    classes = materialize(
        sketches.filter(F.col("id").isNotNull() & F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature")),
        "forest",
    )
    branches = classes.select("id", "signature").mapInArrow(_branches, "id long, region long, path binary")
    pairs = materialize(_ordered_pairs(_neighbour_pairs(branches)), "forest")
    met = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    texts = materialize(source.join(met.hint("merge"), "id").dropDuplicates(["id"]), "forest")
    linked = components(_links(pairs, texts)).withColumnRenamed("u", "id")
    labels = materialize(met.join(linked, "id", "left").select(F.col("id").alias("u"), F.coalesce("m", "id").alias("m")), "forest")

    # Regions that hold several documents, and how many others each one meets.
    shared = classes.join(met, "id", "left_semi").select("id", "signature").mapInArrow(
        _branches, "id long, region long, path binary"
    ).select("id", "region")
    shared = materialize(shared, "forest")
    sizes = materialize(shared.groupBy("region").agg(F.count("*").alias("n")).filter("n > 1"), "forest")
    members = shared.join(sizes, "region")
    reach = materialize(members.groupBy("id").agg(F.sum("n").alias("reach")), "forest")
    members = materialize(members.select("id", "region").join(reach, "id"), "forest")
    tested, crowd = pairs, None
    while True:
        placed = materialize(members.join(labels.withColumnRenamed("u", "id"), "id"), "forest")
        if crowd is None:
            # Two documents alone in a region have met already.
            mixed = placed.groupBy("region").agg(F.count("*").alias("n"), F.min("m").alias("low"), F.max("m").alias("high"))
            crowd = placed.join(materialize(mixed.filter("n > 2 and low < high").select("region"), "forest"), "region").select("id").distinct()
            crowd = materialize(crowd, "forest")
        hubs = placed.groupBy("region").agg(
            F.max(F.struct("reach", (-F.col("id")).alias("id"), "m")).alias("hub")
        ).select("region", (-F.col("hub.id")).alias("hub"), F.col("hub.m").alias("hub_m"))
        # What the hub's group does not hold is compared with the hub now, and
        # chooses a hub of its own next time.
        rest = materialize(
            placed.join(materialize(hubs, "forest"), "region").filter(F.col("m") != F.col("hub_m")), "forest"
        )
        fresh = materialize(
            _ordered_pairs(rest.select(F.col("id").alias("a"), F.col("hub").alias("b"))).join(tested, ["a", "b"], "left_anti"),
            "forest",
        )
        found = _links(fresh, texts)
        if found.isEmpty():
            break
        labels, tested = _regrouped(labels, found), tested.unionByName(fresh)
        members = rest.select("id", "region", "reach")

    grouped = materialize(crowd.join(labels.withColumnRenamed("u", "id"), "id"), "forest")
    fresh = _ordered_pairs(_crowd_pairs(grouped, texts).unionByName(_common_pairs(grouped, texts)))
    found = _links(materialize(fresh.join(tested, ["a", "b"], "left_anti"), "forest"), texts)
    if not found.isEmpty():
        labels = _regrouped(labels, found)

    groups = materialize(
        classes.select("set_key", "id").join(labels, F.col("id") == F.col("u"), "left").select(
            "set_key", F.coalesce("m", "id").alias("m")
        ),
        "forest",
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("m", "id"))
    return sketches.join(groups, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
