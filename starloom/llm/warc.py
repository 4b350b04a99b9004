"""Web archives: a writer that stores equal payloads once, and a reader that salvages damaged files.

Archives are WARC 1.1 files of one gzip member per record, in any store that
pyarrow's file systems reach (local and shared disks, HDFS, S3, GCS).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import Scratch

LEAST_SHARED_BYTES = 100
"""Shorter payloads are always stored in full."""

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
CHUNK = 1 << 20

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
"""The profile of a revisit whose payload equals that of the record it refers to."""


def _header(value: str | None) -> str:
    """A header's value; line breaks can't stand in one."""
    return " ".join((value or "").split("\n")).replace("\r", " ")


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record without compression; a revisit has no block.  ``date`` is the time of writing in UTC."""
    block = b"" if refers_to is not None else payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header(url)}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {len(payload)}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"] if refers_to is not None else []),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Pages with payload (a null html counts as empty), payload_digest and refers_to (null for the page that keeps the payload).

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the smallest
    page_id keeps it.  Only payloads that occur more than once take part in the
    join, and each of them was reduced to one row before any shuffle.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("payload_digest", "first")
    )
    refers = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    return rows.join(shared, "payload_digest", "left").select("page_id", "url", "payload", "payload_digest", refers.alias("refers_to"))


def write_archives(records: DataFrame, uri: str) -> DataFrame:
    """Write an archive for each partition of ``records`` into the new folder ``uri``; return their names and sizes.

    The result is lazy: take it to write the files, once.  A file gets its
    name only when it is whole, and a repeated task replaces it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        if (first := next(batches, None)) is None:
            return
        store, folder = fs.FileSystem.from_uri(uri)
        store.create_dir(folder)
        name, count = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        unfinished = f"{folder}/_{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished, compression=None) as out:
            for batch in chain([first], batches):
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    member = zlib.compressobj(3, zlib.DEFLATED, 31)
                    out.write(member.compress(make_record(*row, date)) + member.flush())
                    count += 1
        store.move(unfinished, f"{folder}/{name}")
        yield pa.RecordBatch.from_pydict({"archive": [f"{uri}/{name}"], "records": pa.array([count], pa.int64())})

    ordered = records.select("page_id", "url", "payload", "payload_digest", "refers_to")
    return ordered.mapInArrow(write, "archive string, records bigint")


class _Source:
    """A file's bytes from a position on; what lies before the position is forgotten."""

    def __init__(self, stream):
        self.stream, self.at, self.held = stream, 0, b""

    def fill(self, size: int) -> bool:
        """Hold ``size`` bytes if the file has as many."""
        while len(self.held) < size and (more := self.stream.read(max(CHUNK, size - len(self.held)))):
            self.held += more
        return len(self.held) >= size

    def skip(self, size: int) -> None:
        self.held, self.at = self.held[size:], self.at + size


def _member(source: _Source) -> tuple[bytes, int]:
    """The content and the length of the gzip member at the position; its checksum is tested."""
    gunzip, parts, size = zlib.decompressobj(31), [], 0
    while not gunzip.eof:
        if not source.fill(size + 1):
            raise ValueError("cut short")
        parts.append(gunzip.decompress(source.held[size : size + CHUNK]))
        size = min(len(source.held), size + CHUNK)
    return b"".join(parts), size - len(gunzip.unused_data)


def _parse(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and length of the record that ``data`` begins with."""
    end = data.find(b"\r\n\r\n")
    if not data.startswith(VERSION) or end < 0:
        raise ValueError("no record")
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = int(headers.get("content-length", ""))
    block, rest = data[end + 4 : end + 4 + size], data[end + 4 + size : end + 8 + size]
    if size < 0 or len(block) < size or rest != b"\r\n\r\n":
        raise ValueError("cut short")
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "")
    if kind == "response" and digest.startswith("sha256:") and hashlib.sha256(block).hexdigest() != digest[7:]:
        raise ValueError("wrong digest")
    return headers, block, end + 8 + size


def _plain(source: _Source) -> tuple[bytes, int]:
    """The uncompressed record at the position."""
    size = CHUNK
    while True:
        whole = not source.fill(size)
        end = source.held.find(b"\r\n\r\n")
        if end >= 0 or whole:
            break
        size *= 2
        if size > 16 * CHUNK:
            raise ValueError("headers without end")
    for line in source.held[: max(end, 0)].split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.lower() == b"content-length":
            source.fill(end + 8 + int(value))
    return source.held, _parse(source.held)[2]


def read_records(stream) -> Iterator[tuple[dict[str, str] | None, bytes, int, int]]:
    """Each good record of an archive as (headers, block, from, to), and each gap as (None, b"", from, to).

    A record whose member, headers, length or digest fails is not given up
    alone: from the next byte on, the reader looks for the start of a gzip
    member or a version line at which a record passes all checks, and goes on
    there.  The bytes between are one gap.
    """
    source, gap = _Source(stream), None
    while source.fill(1):
        source.fill(len(VERSION))
        start = source.at
        try:
            if source.held.startswith(GZIP_MAGIC):
                data, size = _member(source)
                headers, block, used = _parse(data)
                if used != len(data):
                    raise ValueError("more than a record")
            elif source.held.startswith(VERSION):
                data, size = _plain(source)
                headers, block, _ = _parse(data)
            else:
                raise ValueError("no record")
        except (ValueError, zlib.error):
            gap = start if gap is None else gap
            source.skip(1)
            while source.fill(len(VERSION)) or source.held:
                found = [i for i in (source.held.find(GZIP_MAGIC), source.held.find(VERSION)) if i >= 0]
                source.skip(min(found) if found else max(1, len(source.held) - len(VERSION) + 1))
                if found:
                    break
            continue
        if gap is not None:
            yield None, b"", gap, start
            gap = None
        source.skip(size)
        yield headers, block, start, source.at
    if gap is not None:
        yield None, b"", gap, source.at


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the files that column ``archive`` names, and their gaps.

    A gap has record_type ``gap``; gap_start and gap_bytes tell which bytes of
    the archive were passed over.  payload is null for revisits and gaps;
    payload_bytes is the full payload's length for either kind of record.
    """
    names = ["archive", "page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to", "gap_start", "gap_bytes"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def rows(archive: str) -> Iterator[tuple]:
        store, path = fs.FileSystem.from_uri(archive)
        with store.open_input_stream(path, compression=None) as stream:
            for headers, block, start, end in read_records(stream):
                if headers is None:
                    yield archive, None, None, "gap", None, None, None, None, start, end - start
                    continue
                kind = headers.get("warc-type")
                full = int(headers.get("x-payload-length", len(block)))
                yield (
                    archive, _page(headers.get("warc-record-id")), headers.get("warc-target-uri"), kind,
                    None if kind == "revisit" else block, full,
                    headers.get("warc-payload-digest", "").removeprefix("sha256:"), _page(headers.get("warc-refers-to")), None, None,
                )

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for archive in given.column(0).to_pylist():
                held, size = [], 0
                for row in rows(archive):
                    held.append(row)
                    size += len(row[4] or b"") + 200
                    if size > 4 * CHUNK:
                        yield batch(held)
                        held, size = [], 0
                if held:
                    yield batch(held)

    return archives.select("archive").mapInArrow(
        read,
        "archive string, page_id bigint, url string, record_type string, payload binary, payload_bytes bigint,"
        " payload_digest string, refers_to bigint, gap_start bigint, gap_bytes bigint",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read the archives back, and return what each page's record says."""
    scratch = Scratch(spark, "archives")
    uri = scratch.path("warc")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = scratch.materialize(write_archives(mark_revisits(pages), uri if "://" in uri or uri.startswith("file:") else f"file://{uri}"), "names")
    records = read_archives(archives.repartition(max(1, archives.count())))
    digest = F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return records.where("record_type != 'gap'").select(
        "page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to"
    )
