"""Remove passages that an earlier document already holds, byte for byte.

A byte goes when a string of ``length`` bytes (50 by default) covers it that
also starts in a document with a smaller id. The work is split so that no step
holds the corpus, or sorts more text than has a chance to repeat:

1. Every string of ``length`` bytes is filed under an anchor, the 20-byte
   piece in it with the smallest hash. Strings that follow each other mostly
   share their anchor, so a run of about 16 strings becomes one entry of 14
   bytes: hashes of the anchor and of the run's text.
2. Entries meet by anchor. A run whose whole text an earlier document holds is
   repeated. Where one anchor has several texts, parts of them may be equal;
   those few runs, from the first document with each text, are fetched as bytes.
3. Their suffixes are sorted in Burrows-Wheeler order. Going back from known
   boundaries one symbol at a time finds the places where neighbours share 0,
   1, 2, ... symbols. It stops at the least length: neighbours not parted by
   then share a string, and the smallest id of such an interval owns it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicflow.llm import textbytes as tb
from civicflow.session import materialize

#: Bytes of an anchor. Shorter ones occur by chance in text that isn't
#: repeated; longer ones leave fewer strings to share an anchor.
ANCHOR = 20

#: Bytes of a row's tag.
_TAG = 6

#: Bytes of text whose runs are filed, or compared symbol by symbol, at a time.
_STRETCH = 8 << 20
_SUFFIXES = 1 << 20

_U = np.uint64
_LAST_ID = np.iinfo(np.int64).max


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of strings with one anchor: (document, start, strings, hash of
    the anchor, hash of the run's text, start of the anchor)."""
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty.astype(_U), empty.astype(_U), empty
    hashes = tb.SubstringHash(data)
    pieces = hashes.windows(ANCHOR)
    # The high half orders the pieces, the position breaks ties to the left.
    least = (pieces >> _U(32) << _U(32)) | np.arange(len(pieces), dtype=_U)
    width, have = length - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least & _U(0xFFFFFFFF)).astype(np.int64)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = document[:len(anchor)] == document[length - 1:]
    turn = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]) | (document[1:len(anchor)] != document[:len(anchor) - 1])
    start = np.flatnonzero(whole & np.concatenate(([True], turn)))
    last = np.flatnonzero(whole & np.concatenate((turn, [True])))
    at = anchor[start]
    text = tb.mix(hashes.of(start, last + length) + (at - start).astype(_U))
    owner = document[start]
    return owner, start - offsets[owner], last - start + 1, pieces[at], text, at - offsets[owner]


def _planes(values: np.ndarray, keep: int) -> bytes:
    """The lowest ``keep`` bytes of each value, first all lowest bytes, then
    the next: high bytes of small or sorted numbers then compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, :keep].T).tobytes()


def _numbers(planes: bytes, keep: int, kind) -> np.ndarray:
    raw = np.frombuffer(planes, np.uint8).reshape(keep, -1)
    out = np.zeros((raw.shape[1], np.dtype(kind).itemsize), np.uint8)
    out[:, :keep] = raw.T
    return out.view(kind).ravel()


_ENTRY = "bucket int, ids binary, tags binary, counts binary, anchors binary, texts binary, starts binary, sizes binary"


def _file_runs(buckets: int, length: int):
    """(id, tag, text) to rows of _ENTRY: the runs of a batch of documents,
    for each bucket of anchors and ordered by document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = np.array(batch.column(0)), np.array(batch.column(1))
            data, offsets = tb.text_bytes(batch.column(2))
            parts, size = [], 0
            for i, j in tb.chunks(offsets):
                own = _runs(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], length)
                parts.append((own[0] + i, own[1].astype(np.uint32), own[2].astype(np.uint8), own[3], own[4]))
                size += offsets[j] - offsets[i]
                if size >= _STRETCH or j == batch.num_rows:
                    yield _filed(ids, tags, *map(np.concatenate, zip(*parts)), buckets)
                    parts, size = [], 0

    return run


def _filed(ids, tags, owner, start, size, anchor, text, buckets: int) -> pa.RecordBatch:
    bucket = (anchor % _U(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for b in np.flatnonzero(np.diff(edges)):
        own = order[edges[b]:edges[b + 1]]
        who, counts = np.unique(owner[own], return_counts=True)
        rows.append((
            int(b), _planes(ids[who], 8), _planes(tags[who], _TAG), _planes(counts.astype(np.uint32), 4),
            _planes(anchor[own] >> _U(32), 4), _planes(text[own], 6), _planes(start[own], 4), size[own].tobytes(),
        ))
    names = [f.split()[0] for f in _ENTRY.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], pa.binary() if k else pa.int32()) for k in range(len(names))], names
    )


_SPANS = "id long, tag long, ask boolean, starts array<int>, sizes array<int>"


def _span_rows(ids, tags, starts, sizes, ask: bool) -> pa.RecordBatch:
    """One row for each document, with the lists of its runs."""
    order = np.lexsort((starts, tags, ids))
    ids, tags, starts, sizes = ids[order], tags[order], starts[order], sizes[order]
    first = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])))) if len(ids) else order
    offsets = pa.array(np.append(first, len(ids)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (starts, sizes)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), pa.array(tags[first]), pa.array(np.full(len(first), ask)), *lists],
        ["id", "tag", "ask", "starts", "sizes"],
    )


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of _ENTRY, sorted by bucket, to rows of _SPANS: repeated runs, and
    with ``ask`` the runs whose text is wanted."""
    bucket, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != bucket and rows:
                yield from _compare_bucket(rows)
                rows = []
            bucket = row["bucket"]
            rows.append(row)
    if rows:
        yield from _compare_bucket(rows)


def _compare_bucket(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    def column(name, keep, kind):
        return np.concatenate([_numbers(r[name], keep, kind) for r in rows])

    counts = column("counts", 4, np.uint32)
    ids = np.repeat(column("ids", 8, np.int64), counts)
    tags = np.repeat(column("tags", _TAG, np.int64), counts)
    anchors, texts = column("anchors", 4, np.uint32), column("texts", 6, _U)
    starts, sizes = column("starts", 4, np.uint32), column("sizes", 1, np.uint8)
    order = np.lexsort((ids, texts, anchors))
    a, t, d = anchors[order], texts[order], ids[order]
    new_anchor = np.concatenate(([True], a[1:] != a[:-1]))
    new_text = new_anchor | np.concatenate(([True], t[1:] != t[:-1]))
    owned = d == d[new_text][np.cumsum(new_text) - 1]
    repeated = order[~owned]
    group = np.cumsum(new_anchor) - 1
    several = np.bincount(group[new_text])[group] > 1
    wanted = order[owned & several]
    yield _span_rows(ids[repeated], tags[repeated], starts[repeated], sizes[repeated], False)
    yield _span_rows(ids[wanted], tags[wanted], starts[wanted], sizes[wanted], True)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        packed = [squeeze(x or b"") for x in batch.column(2).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(packed, pa.binary()), batch.column(3)], ["id", "tag", "packed", "carried"]
        )


def _fetch(length: int):
    """(id, tag, packed, starts, sizes, carried) to (anchor, at, id, tag,
    starts, run): each text once for a document, with the place of its anchor and all
    its places there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for id_, tag, packed, starts, sizes in zip(*(c.to_pylist() for c in batch.columns[:5])):
                text, places = expand(packed), defaultdict(list)
                for s, n in zip(starts, sizes):
                    places[text[s:s + n + length - 1]].append(s)
                out += [(id_, tag, where, run) for run, where in places.items()]
            if not out:
                continue
            ids, tags, starts, texts = zip(*out)
            data, offsets = tb.text_bytes(pa.array(texts, pa.binary()))
            owner, _, _, anchor, _, at = _runs(data, offsets, length)
            # A run keeps its anchor when it is looked at alone.
            first = np.searchsorted(owner, np.arange(len(texts)))
            key = anchor[first].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key), pa.array(at[first].astype(np.int32)), pa.array(ids, pa.int64()), pa.array(tags, pa.int64()),
                    pa.array(starts, pa.list_(pa.int32())), pa.array(texts, pa.binary()),
                ],
                ["anchor", "at", "id", "tag", "starts", "run"],
            )

    return run


def shared_intervals(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order, and for each whether it shares fewer
    than ``least`` symbols with the one before. Suffixes are told apart no
    further than that."""
    n = len(text)
    padded = np.concatenate((text, np.zeros(least + 8, np.uint8)))
    rank = np.zeros(n + least + 8, _U)
    for k in range(8):
        rank[:n] = rank[:n] << _U(8) | padded[k:k + n]
    have = 0
    while True:
        order = np.argsort(rank[:n], kind="stable")
        ordered = rank[order]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        have = have or 8
        if have >= least:
            break
        dense = np.zeros(len(rank), _U)
        dense[order] = np.cumsum(new).astype(_U)
        step = min(have, least - have)
        rank[:n] = dense[:n] << _U(32) | dense[step:step + n]
        have += step
    # Backward extension: suffixes p - 1 and p that begin alike share one
    # symbol more than their remainders, which lie as far apart in the order.
    place = np.empty(n + 1, np.int64)
    place[order] = np.arange(n)
    place[n] = -1
    first = text[order]
    parted = np.concatenate(([True], first[1:] != first[:-1]))
    after = place[order + 1]
    low, high = np.minimum(after[:-1], after[1:]), np.maximum(after[:-1], after[1:])
    open_ = np.flatnonzero(~parted[1:])
    for _ in range(1, least):
        known = np.cumsum(parted)
        split = known[high[open_]] != np.where(low[open_] < 0, -1, known[low[open_]])
        if not split.any():
            break
        parted[open_[split] + 1] = True
        open_ = open_[~split]
    return order, parted


def _owned_earlier(length: int):
    """(anchor, at, id, tag, starts, run), sorted by anchor, to rows of _SPANS
    for the strings that a run of an earlier document holds too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            if rest.column("run").nbytes < _SUFFIXES:
                continue
            anchors = rest.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if whole:
                yield from compare(rest.slice(0, whole))
                rest = rest.slice(whole)
        if rest is not None and rest.num_rows:
            yield from compare(rest)

    def may_share(table: pa.Table) -> np.ndarray:
        """Whether another run has the same bytes next to the anchor. A string
        has at least half of its bytes beyond the anchor on one side of it, so
        runs that differ there on both sides share none."""
        data, offsets = tb.text_bytes(table.column("run").chunk(0))
        hashes = tb.SubstringHash(data)
        anchor = offsets[:-1] + table.column("at").to_numpy()
        half = (length - ANCHOR + 1) // 2
        out = np.zeros(len(anchor), bool)
        for start, end in ((anchor - half, anchor + ANCHOR), (anchor, anchor + ANCHOR + half)):
            inside = np.flatnonzero((start >= offsets[:-1]) & (end <= offsets[1:]))
            _, kind, count = np.unique(hashes.of(start[inside], end[inside]), return_inverse=True, return_counts=True)
            out[inside] |= count[kind] > 1
        return out

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        table = table.filter(pa.array(may_share(table))).combine_chunks()
        if not table.num_rows:
            return
        ids, tags = table.column("id").to_numpy(), table.column("tag").to_numpy()
        data, offsets = tb.text_bytes(table.column("run").chunk(0))
        sizes = np.diff(offsets)
        # A separator that UTF-8 never uses ends each run.
        text = np.full(len(data) + len(ids), 0xFF, np.uint8)
        text[np.arange(len(data)) + np.repeat(np.arange(len(ids)), sizes)] = data
        order, parted = shared_intervals(text, length)
        interval = np.cumsum(parted) - 1
        begin = offsets[:-1] + np.arange(len(ids))
        who = np.repeat(np.arange(len(ids)), sizes + 1)[order]
        within = order - begin[who]
        string = within <= sizes[who] - length  # else the separator is in it
        interval, who, within = interval[string], who[string], within[string]
        owner = np.full(len(order), _LAST_ID)
        np.minimum.at(owner, interval, ids[who])
        late = ids[who] > owner[interval]
        who, within = who[late], within[late]
        if not len(who):
            return
        places = table.column("starts").chunk(0)
        first = places.offsets.to_numpy().astype(np.int64)
        counts = np.diff(first)[who]
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - (first[:-1] - first[0])[who], counts)
        starts = places.flatten().to_numpy()[at] + np.repeat(within, counts)
        who = np.repeat(who, counts)
        yield _span_rows(ids[who], tags[who], starts, np.ones(len(who), np.int64), False)

    return run


def _cut(length: int):
    """(id, packed, starts, sizes, carried) to the result rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, starts, sizes in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                text = expand(packed)
                if not starts:
                    rows.append((len(text), 0, [], text))
                    continue
                change = np.zeros(len(text) + 1, np.int32)
                starts, sizes = np.concatenate(starts), np.concatenate(sizes)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + sizes + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).reshape(-1, 2)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), len(text) - len(kept), [{"start": int(s), "end": int(e)} for s, e in edges], kept))
            n_bytes, n_removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary()), batch.column(4)],
                ["id", "n_bytes", "n_removed", "spans", "kept", "carried"],
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, carry: Sequence[str] = ()
) -> DataFrame:
    """Per document: ``id_col``, n_bytes, n_removed, spans (the removed byte
    ranges, start and end), kept (the remaining bytes), and carried, a struct
    of the columns named in ``carry``.

    A null text is empty and loses nothing, nor does a text shorter than
    ``length``. A null id counts as later than every other id. Rows that share
    an id never count as earlier than each other. Further columns of ``docs``
    are ignored."""
    spark = docs.sparkSession
    tb.limit_batches(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.col(text_col)
    # The tag tells rows apart that share an id. Equal texts may share it.
    source = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.xxhash64(text).bitwiseAND((1 << 8 * _TAG) - 1).alias("tag"),
        text.alias("text"),
        F.struct(*carry or [F.lit(0).alias("none")]).alias("carried"),
    )
    carried = source.schema["carried"]
    found = materialize(
        source.select("id", "tag", "text").mapInArrow(_file_runs(buckets, length), _ENTRY)
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_compare_runs, _SPANS),
        "passages",
    )
    # Both joins below take the same columns and rows of this side by merging,
    # so that Spark packs and shuffles the texts once for the two.
    packed = source.mapInArrow(_pack, StructType.fromDDL("id long, tag long, packed binary").add(carried))
    packed = packed.filter("id is not null and tag is not null")

    def by_document(spans: DataFrame) -> DataFrame:
        return spans.groupBy("id", "tag").agg(F.collect_list("starts").alias("starts"), F.collect_list("sizes").alias("sizes"))

    asked = by_document(found.filter("ask")).select("id", "tag", F.flatten("starts").alias("starts"), F.flatten("sizes").alias("sizes"))
    partly = (
        packed.join(asked.hint("merge"), ["id", "tag"])
        .select("id", "tag", "packed", "starts", "sizes", "carried")
        .mapInArrow(_fetch(length), "anchor long, at int, id long, tag long, starts array<int>, run binary")
        .repartition(buckets, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_owned_earlier(length), _SPANS)
    )
    spans = by_document(found.filter("not ask").unionByName(partly))
    return (
        packed.join(spans.hint("merge"), ["id", "tag"], "left")
        .select("id", "packed", "starts", "sizes", "carried")
        .mapInArrow(
            _cut(length),
            StructType.fromDDL(
                "id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"
            ).add(carried),
        )
        .select(F.nullif("id", F.lit(_LAST_ID)).alias(id_col), "n_bytes", "n_removed", "spans", "kept", "carried")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the 50-byte strings that an earlier one
    holds: how much went, in how many places, and a digest of the rest."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
