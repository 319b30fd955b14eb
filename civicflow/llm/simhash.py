"""Near-duplicate documents by 64-bit SimHash fingerprints, found exactly.

Documents are linked when their fingerprints differ in at most four bits. The
search is a forest of vantage-point trees over the distinct fingerprints. A
tree parts its prints by their Hamming distance to one of them, its vantage
point. By the triangle inequality, two prints within four bits of each other
have distances to it that differ by four at most, so a branch needs to know
only the prints of its neighbour that lie so close to the boundary: they are
sent to both sides, and no branch ever looks into another.

Unrelated fingerprints all lie about 32 bits from any vantage point, which
leaves most of them at every boundary. The roots of the forest therefore don't
part by distance. They cut the 64 bits into six blocks, of which two prints
within four bits share at least two, and there is a tree for each pair of
blocks and each value of it. A tree of a few prints is searched at once, one of
some thousand in memory, and a larger one is parted by a vantage point while its
rows stream past, and dealt out anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import textbytes as tb
from civicflow.operators.graph import components
from civicflow.session import materialize

SHINGLE_WORDS = 4
SEED = 42
#: Linked fingerprints differ in so many bits at most.
RADIUS = 4

#: Prints of a tree that are compared with each other directly, that are
#: searched without further branches, and that are held in one task.
FEW, LEAF, MOST = 64, 512, 1 << 15
#: A branch must leave out at least this share of its tree's prints.
LEAST_PRUNED = 0.1

_FOUND = "a long, b long, tree long, print long"


def simhash(text: str | None) -> int:
    """The fingerprint of a text: a bit is set if it is in more than half of
    the XXH64 hashes of all four-word shingles, repeated ones included. Letters
    A-Z are lower-cased. A text of fewer words is one shingle; without words
    the fingerprint is zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends[min(SHINGLE_WORDS, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends)], np.uint64)
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        part = hashes[k:k + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([simhash(t.as_py()) for t in batch.column(1)], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["id", "print"])


def distances(prints: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((prints ^ other).view(np.uint64)).astype(np.int64)


def vantage(prints: np.ndarray) -> tuple[int, int] | None:
    """(vantage point, boundary) that part the prints best: those within the
    boundary from those beyond it or less than RADIUS inside. None if one side
    would hold nearly all of them."""
    best, cost = None, (1 - LEAST_PRUNED) * len(prints)
    for point in prints[::max(1, len(prints) // 8)]:
        within = np.cumsum(np.bincount(distances(prints, point), minlength=65))
        beyond = len(prints) - np.concatenate((np.zeros(RADIUS, np.int64), within[:-RADIUS]))
        larger = np.maximum(within, beyond)
        if larger.min() < cost:
            best, cost = (int(point), int(larger.argmin())), larger.min()
    return best


def _sides(prints: np.ndarray, point: int, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    d = distances(prints, np.int64(point))
    return np.flatnonzero(d <= boundary), np.flatnonzero(d > boundary - RADIUS)


def search_tree(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) of places that connect all prints linked to each other,
    directly or through others; at most one pair for each place of a leaf."""
    pairs, todo = [], [np.arange(len(prints))]
    while todo:
        part = todo.pop()
        branch = vantage(prints[part]) if len(part) > LEAF else None
        if branch:
            todo += [part[side] for side in _sides(prints[part], *branch)]
            continue
        while len(part):
            seed, reached, part = part[0], part[:1], part[1:]
            while len(reached) and len(part):
                near, step = np.zeros(len(part), bool), 1 + (1 << 18) // len(part)
                for k in range(0, len(reached), step):
                    near |= (distances(prints[reached[k:k + step], None], prints[part]) <= RADIUS).any(axis=0)
                reached, part = part[near], part[~near]
                pairs.append((np.full(len(reached), seed), reached))
    return tuple(np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n places, the smallest one that each is connected to by pairs."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _links(rows: np.ndarray) -> pa.RecordBatch:
    """Whole trees, as rows (tree, print, id), to links between their ids."""
    tree, prints = rows[:, 0], rows[:, 1]
    starts = np.flatnonzero(np.concatenate(([True], tree[1:] != tree[:-1])))
    size = np.diff(np.append(starts, len(rows)))
    pairs = []
    at, k = np.flatnonzero(np.repeat(size <= FEW, size)), 1
    while len(at):
        at = at[at + k < len(rows)]
        at = at[tree[at] == tree[at + k]]
        close = at[distances(prints[at], prints[at + k]) <= RADIUS]
        pairs.append((close, close + k))
        k += 1
    for start, n in zip(starts[size > FEW], size[size > FEW]):
        a, b = search_tree(prints[start:start + n])
        pairs.append((a + start, b + start))
    root = _roots(len(rows), *(np.concatenate(side) for side in zip(*pairs)))
    linked = np.flatnonzero(root != np.arange(len(rows)))
    none = pa.nulls(len(linked), pa.int64())
    return _batch(pa.array(rows[linked, 2]), pa.array(rows[root[linked], 2]), none, none)


def _batch(*columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), [f.split()[0] for f in _FOUND.split(", ")])


def _parted(rows: np.ndarray, point: int, boundary: int) -> pa.RecordBatch:
    """Rows of one tree, dealt to its two branches."""
    out = []
    for side, chosen in enumerate(_sides(rows[:, 1], point, boundary)):
        part = rows[chosen]
        part[:, 0] = tb.mix(part[:, 0].view(np.uint64) + np.uint64(side + 1)).view(np.int64)
        out.append(part)
    tree, prints, ids = np.concatenate(out).T
    return _batch(pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(tree), pa.array(prints))


def _search(most: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (tree, print, id), sorted by tree, to links (a, b), and for
        trees of more than ``most`` prints to rows of their branches."""
        open_, limit, branch = np.zeros((0, 3), np.int64), most, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            if branch:
                n = np.searchsorted(rows[:, 0], branch[0], "right")
                if n:
                    yield _parted(rows[:n], *branch[1:])
                if n == len(rows):
                    continue
                rows, branch = rows[n:], None
            rows = np.concatenate((open_, rows))
            cut = np.searchsorted(rows[:, 0], rows[-1, 0])
            if cut:
                yield _links(rows[:cut])
                limit = most
            open_ = rows[cut:]
            if len(open_) > limit:
                found = vantage(open_[:, 1])
                if found:
                    branch = (open_[0, 0], *found)
                    yield _parted(open_, *found)
                    open_, limit = open_[:0], most
                else:
                    # Too much alike to part, at least so far.
                    limit = 2 * len(open_)
        if len(open_):
            yield _links(open_)

    return search


def link_prints(prints: DataFrame, most: int = MOST) -> DataFrame:
    """Links (a, b) that connect the ids of all fingerprints within RADIUS
    bits, directly or through others. ``prints``: distinct fingerprints
    (print), each with an id of its own."""
    # More blocks must agree the more prints there are, so that trees of
    # unrelated ones stay small.
    count, agree = prints.count(), 2
    while count >> (64 * agree // (agree + RADIUS)) > FEW // 2:
        agree += 1
    edges = [64 * k // (agree + RADIUS) for k in range(agree + RADIUS + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = np.array([sum(chosen) for chosen in combinations(blocks, agree)], np.uint64).view(np.int64).tolist()
    trees = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)])
    rows = prints.select(F.explode(trees).alias("tree"), "print", "id")
    links = None
    while True:
        found = materialize(
            rows.repartition("tree").sortWithinPartitions("tree").mapInArrow(_search(most), _FOUND), "simhash"
        )
        new = found.filter("tree is null").select(F.col("a").alias("u"), F.col("b").alias("v"))
        links = new if links is None else links.unionByName(new)
        rows = found.filter("tree is not null").select("tree", "print", F.col("a").alias("id"))
        if rows.isEmpty():
            return links


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = MOST) -> DataFrame:
    """Per row: ``id_col``, fingerprint (16 hexadecimal digits) and
    component_id, the smallest id reachable over links.

    A null text, an empty one and one without words have fingerprint zero,
    which is linked like any other. Rows that share an id are documents of
    their own with that id. A row without id belongs to the group of documents
    that have its fingerprint; if none has an id, its component_id is null.
    Further columns of ``docs`` are ignored."""
    tb.limit_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = materialize(source.mapInArrow(_prints, "id long, print long"), "simhash")
    # An id that occurs with several prints stands for all of them, as it
    # would for one document, so links still lead to it.
    prints = materialize(marked.filter("id is not null").groupBy("print").agg(F.min("id").alias("id")), "simhash")
    labels = components(link_prints(prints, most))
    groups = materialize(
        prints.join(labels, F.col("id") == F.col("u"), "left").select("print", F.coalesce("m", "id").alias("component_id")),
        "simhash",
    )
    return marked.join(groups, "print", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all ``documents``."""
    return simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
