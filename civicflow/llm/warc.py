"""Write captures as WARC archives, and put archived transactions together.

An archive holds up to three records for a capture: the request, the response
(or a revisit, when an earlier response has the same payload) and metadata.
They may lie anywhere in an archive. Request and metadata name the response's
record in WARC-Concurrent-To, and reading joins them on that into one nested
row per capture. A revisit names the response that holds its payload in
WARC-Refers-To.

Each record is a gzip member of its own, as the format advises, so a reader can
start at any of them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import fresh_folder, materialize

#: Payloads below this size are always stored.
LEAST_SHARED_PAYLOAD = 100
#: An archive is closed when it has reached this size, compressed.
ARCHIVE_BYTES = 8 << 20

_SCHEME = "urn:capture:"
_DATE = "2024-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, record_id: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", _DATE), *headers, ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def _capture(page: int, url: str | None, payload: bytes, source: int | None) -> bytes:
    """The three records of a page; ``source`` is the page it revisits."""
    # Line breaks would end the header field.
    target = "".join((url or "").split())
    name = f"{_SCHEME}{page}"
    digest = base64.b32encode(hashlib.sha256(payload).digest()).decode().rstrip("=")
    about = [("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha256:{digest}")]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    answer = [("Content-Type", "application/http; msgtype=response")]
    if source is None:
        main = _record("response", name, about + answer, http + payload)
    else:
        refers = [("WARC-Profile", _REVISIT), ("WARC-Refers-To", f"<{_SCHEME}{source}>")]
        main = _record("revisit", name, about + refers + answer, http)
    concurrent = [("WARC-Target-URI", target), ("WARC-Concurrent-To", f"<{name}>")]
    asked = _record("request", f"{name}:request", concurrent + [("Content-Type", "application/http; msgtype=request")], b"GET / HTTP/1.1\r\n\r\n")
    notes = _record("metadata", f"{name}:metadata", concurrent + [("Content-Type", "application/warc-fields")], b"charset: utf-8\r\n")
    return asked + main + notes


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        number, out, names = 0, io.BytesIO(), []

        def close() -> None:
            final = f"{task.partitionId():08d}-{number:08d}.warc.gz"
            # A task that runs again writes the same captures and replaces them whole.
            part = f"{root}/_{final}.{task.taskAttemptId()}"
            with files.open_output_stream(part, compression=None) as stream:
                stream.write(out.getvalue())
            files.move(part, f"{root}/{final}")
            names.append(final)

        for batch in batches:
            for page, url, html, source in zip(*(c.to_pylist() for c in batch.columns)):
                out.write(_capture(page, url, (html or "").encode(), source))
                if out.tell() >= ARCHIVE_BYTES:
                    close()
                    number, out = number + 1, io.BytesIO()
        if out.tell():
            close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write the captures of ``pages`` to ``folder``, which all executors must
    reach, and return the names of the archives.

    Of pages with equal payloads of LEAST_SHARED_PAYLOAD bytes or more, that
    with the smallest id is stored and the others revisit it. A null payload
    is empty, a null url too. Rows with a null id cannot be named and are left
    out. Rows that repeat an id must be removed before. Further columns are
    ignored."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).filter("id is not null")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.filter(F.octet_length(payload) >= LEAST_SHARED_PAYLOAD).select("id", F.sha2(payload, 256).alias("digest"))
    digests = materialize(digests, "warc")
    # One row for each payload that several pages share.
    first = materialize(digests.groupBy("digest").agg(F.min("id").alias("source"), F.count("*").alias("n")).filter("n > 1"), "warc")
    revisits = digests.join(first, "digest").filter("id > source").select("id", "source")
    return materialize(
        pages.join(revisits, "id", "left").select("id", "url", "html", "source").mapInArrow(_write(folder), "archive string"), "warc"
    )


def _members(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (by lower-case name) and block of each record of an archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        headers = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(":")
            headers[key.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


_RECORD = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, block binary"
)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _RECORD.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.binary()]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    for batch in batches:
        for content in batch.column(0):
            found, size = [], 0
            for headers, block in _members(content.as_py()):
                kind = headers.get("warc-type")
                digest = length = None
                if kind in ("response", "revisit"):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    fields = dict(x.lower().split(b":", 1) for x in head.split(b"\r\n")[1:] if b":" in x)
                    length = int(fields.get(b"content-length", len(payload)))
                    if kind == "response":
                        digest, length = hashlib.sha256(payload).hexdigest(), len(payload)
                    else:  # the payload lies elsewhere; its digest is on record
                        coded = headers.get("warc-payload-digest", "").partition(":")[2]
                        digest = base64.b32decode(coded + "=" * (-len(coded) % 8)).hex()
                    block = payload
                bare = lambda key: headers.get(key, "").strip("<>") or None
                found.append((bare("warc-record-id"), kind, bare("warc-concurrent-to"), bare("warc-refers-to"), headers.get("warc-target-uri"), digest, length, block))
                size += len(block)
                if size > 4 << 20:
                    yield rows(found)
                    found, size = [], 0
            if found:
                yield rows(found)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content").mapInArrow(_parse, _RECORD)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: record_id, record_type, refers_to, target_uri,
    payload_digest and payload_bytes of its response or revisit, and the
    blocks of the records concurrent to it, as struct ``request`` and array
    ``metadata`` (null and empty where there are none).

    A request or metadata record without a response belongs to no capture."""
    main = records.filter(F.col("record_type").isin("response", "revisit")).drop("concurrent_to", "block")
    others = (
        records.filter(F.col("record_type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
        .groupBy("concurrent_to")
        .agg(
            F.min(F.when(F.col("record_type") == "request", F.struct("record_id", "block"))).alias("request"),
            F.collect_list(F.when(F.col("record_type") == "metadata", F.struct("record_id", "block"))).alias("metadata"),
        )
    )
    return main.join(others, F.col("record_id") == F.col("concurrent_to"), "left").select(
        "record_id", "record_type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "request", "metadata"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``pages`` written to WARC archives and read back as captures."""
    folder = fresh_folder(spark, "work", "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return assemble_transactions(read_records(spark, folder)).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri", F.decode("request.block", "UTF-8").alias("request"),
        F.size("metadata").alias("metadata_records"),
    )
