"""WARC archives of pages: writing, normalising to a member per record, and reading back.

A crawler that compresses an archive as one gzip stream makes it readable only from its
start. The normaliser inflates such a stream once, writes every record as a gzip member
of its own, and writes an index of the members beside the archive, so that single
records can be read. Memory is bounded by the largest record.

Files are written under a folder that all executors share, with a new name for each
attempt of a task; only names that a finished task reports are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_small
from cabstar.session import checkpoint_reliably, new_run_dir

# Payloads of several pages up to which their list is sent to every task.
BROADCAST_PAYLOADS = 200_000

# Names of stores in Spark's settings, and those that the file library knows them by.
SCHEMES = {"s3a": "s3", "s3n": "s3"}

_CHUNK = 1 << 20
_INDEX = "archive string, offset long, length long"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder given as a path or URI; ``file:/x`` counts as ``file:///x``.

    Stores that go by another name here get it; the others are reached through Hadoop's file systems.
    """
    scheme, colon, rest = uri.partition(":")
    if scheme == "file":
        return pafs.FileSystem.from_uri("/" + rest.lstrip("/"))
    if scheme == "dbfs":  # mounted in every executor
        return pafs.FileSystem.from_uri("/dbfs/" + rest.lstrip("/"))
    if not colon or SCHEMES.get(scheme, scheme) in ("s3", "gs", "hdfs", "abfs", "abfss"):
        return pafs.FileSystem.from_uri(SCHEMES.get(scheme, scheme) + colon + rest)
    host, _, path = rest.lstrip("/").partition("/")
    return pafs.HadoopFileSystem(f"{scheme}://{host}"), "/" + path


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the headers of the answer, with its length, but no payload."""
    length = len(html)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        block += html
    else:
        head.append(f"WARC-Refers-To: {_record_id(refers_to)}")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """page_id, payload_bytes, payload_digest, record_type, refers_to, url and payload of a record.

    Length and digest of a response are those of the payload read; a revisit states them.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, page = fields["WARC-Type"], _page_of(fields["WARC-Record-ID"])
    if kind == "revisit":
        length = int(http.decode().rsplit("Content-Length: ", 1)[1].split("\r\n")[0])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return page, length, digest, kind, _page_of(fields["WARC-Refers-To"]), fields.get("WARC-Target-URI"), None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page, len(payload), digest, kind, None, fields.get("WARC-Target-URI"), payload


def _write_streams(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write the records of a task as one gzip stream and report its name."""
    fs, root = _filesystem(folder)
    fs.create_dir(root, recursive=True)
    name, packer, out = f"{root}/{uuid.uuid4().hex}.warc.gz", zlib.compressobj(6, zlib.DEFLATED, 31), None
    for batch in batches:
        for page_id, url, html, sha1, refers_to in zip(*batch.columns, strict=True):
            digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
            out = out or fs.open_output_stream(name, compression=None)
            out.write(packer.compress(warc_record(page_id.as_py(), url.as_py(), html.as_py(), digest, refers_to.as_py(), date)))
    if out:
        out.write(packer.flush())
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])


def records_of_stream(stream: BinaryIO) -> Iterator[bytes]:
    """Split a gzip stream of WARC records, of one member or many, reading it once."""
    unpacker, held = zlib.decompressobj(31), bytearray()
    need = None
    while chunk := stream.read(_CHUNK):
        while chunk:
            held += unpacker.decompress(chunk)
            chunk = unpacker.unused_data
            if unpacker.eof:
                unpacker = zlib.decompressobj(31)
        start = 0
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n", start)
                if end < 0:
                    break
                length = held[start:end].lower().rsplit(b"\r\ncontent-length:", 1)[1].split(b"\r\n")[0]
                need = end + 4 + int(length) + 4 - start
            if len(held) - start < need:
                break
            yield bytes(held[start : start + need])
            start, need = start + need, None
        del held[:start]
    if held:
        raise ValueError("the archive ends within a record")


def normalise_archive(fs: pafs.FileSystem, name: str) -> tuple[str, list[tuple[int, int]]]:
    """Rewrite the archive ``name`` with a gzip member per record and an index of offsets and lengths beside it."""
    target, places, at = f"{name.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.members.warc.gz", [], 0
    with fs.open_input_stream(name, compression=None) as source, fs.open_output_stream(target, compression=None) as out:
        for record in records_of_stream(source):
            member = gzip.compress(record, 6, mtime=0)
            out.write(member)
            places.append((at, len(member)))
            at += len(member)
    with fs.open_output_stream(target.replace(".warc.gz", ".index.jsonl"), compression=None) as out:
        for offset, length in places:
            out.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
    return target, places


def _normalise(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    fs, _ = _filesystem(folder)
    for batch in batches:
        for name in batch.column(0).to_pylist():
            target, places = normalise_archive(fs, name)
            columns = [pa.array([target] * len(places)), *(pa.array([p[i] for p in places], pa.int64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["archive", "offset", "length"])


def _read_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    fs, _ = _filesystem(folder)
    names = [x.split()[0] for x in _RECORD.split(", ")]
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
    opened, file = None, None
    for batch in batches:
        rows, held = [], 0
        for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if name != opened:
                opened, file = name, fs.open_input_file(name)
            file.seek(offset)
            rows.append(parse_record(gzip.decompress(file.read(length))))
            held += rows[-1][1]
            if held > 16 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def plan_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide which pages get a response record and which revisit one with the same payload.

    Returns page_id, url, html (UTF-8 bytes, null as empty), sha1 and refers_to. Of pages
    with equal payloads of at least ``least_bytes`` bytes the one with the largest page_id is
    the response; one without a page_id revisits it.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    ids = pages.select("page_id", F.sha1(html).alias("sha1"), F.length(html).alias("bytes")).where(F.col("bytes") >= least_bytes)
    payloads = ids.groupBy("sha1").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("pages"))
    # Few payloads repeat, so these go to the pages; if there are too many, the join shuffles the pages.
    repeated = broadcast_if_small(checkpoint_reliably(payloads.where("pages > 1").drop("pages")), BROADCAST_PAYLOADS)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to")
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    return rows.join(repeated, "sha1", "left").select("page_id", "url", "html", "sha1", refers_to)


def archive_pages(
    pages: DataFrame, folder: str | None = None, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives and normalise them; returns the index of the records.

    ``folder`` must be reachable from all executors; the default is a new one under the
    application's shared folder. Each task writes one archive. An empty table writes none.
    """
    folder = folder or new_run_dir(pages.sparkSession, "web-archive")
    records = plan_records(pages, least_bytes).select(
        F.col("page_id").cast("long"), "url", "html", "sha1", F.col("refers_to").cast("long")
    )
    streams = checkpoint_reliably(records.mapInArrow(partial(_write_streams, folder=folder, date=date), "archive string"))
    streams = streams.repartition(max(1, streams.count()))
    return checkpoint_reliably(streams.mapInArrow(partial(_normalise, folder=folder), _INDEX))


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` (archive, offset, length) lists.

    Returns page_id, payload_bytes, payload_digest (SHA-1 in base 32), record_type, refers_to,
    url and payload (null for revisits).
    """
    some = index.select("archive").first()
    folder = some[0].rsplit("/", 1)[0] if some else "/"
    return index.select("archive", "offset", "length").mapInArrow(partial(_read_records, folder=folder), _RECORD)
