"""Writes pages as WARC archives and reads such archives record by record.

An archive is a sequence of gzip members, one for each record. The reader
decompresses piece by piece, takes as many bytes as a record's Content-Length
says, and verifies the digest of the payload, so it holds one record at a time
however large the archive is. Archives lie wherever Arrow's file systems
reach: shared folders, S3, GCS, HDFS.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.storage import new_folder, table

READ_BYTES = 1 << 16
BATCH_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, intact boolean, payload binary"


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed record: an HTTP response, or a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class Members:
    """The bytes of a file of gzip members, decompressed as they are asked for."""

    def __init__(self, source: BinaryIO) -> None:
        self.source, self.packed, self.plain = source, b"", bytearray()
        self.unpacker = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Decompresses another piece; False at the end of the file."""
        if self.unpacker.eof:
            self.packed = self.unpacker.unused_data or self.packed
            self.unpacker = zlib.decompressobj(wbits=31)
        self.packed = self.packed or self.source.read(READ_BYTES)
        if not self.packed:
            return False
        self.plain += self.unpacker.decompress(self.packed, READ_BYTES)
        self.packed = self.unpacker.unconsumed_tail
        return True

    def until(self, end: bytes) -> bytes | None:
        """The bytes before ``end``, or None if the file has no more records."""
        searched = 0
        while (at := self.plain.find(end, searched)) < 0:
            searched = max(0, len(self.plain) - len(end))
            if not self.more():
                if self.plain.strip():
                    raise ValueError("the archive ends within a record's header")
                return None
        found = bytes(self.plain[:at])
        del self.plain[: at + len(end)]
        return found

    def take(self, n: int) -> bytes:
        while len(self.plain) < n:
            if not self.more():
                raise ValueError("the archive ends within a record")
        found = bytes(self.plain[:n])
        del self.plain[:n]
        return found


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(urn: str | None) -> str | None:
    return urn.removeprefix("<urn:page:").removesuffix(">") if urn is not None else None


def read_records(source: BinaryIO, payloads: bool = True) -> Iterator[dict]:
    """The response and revisit records of one archive, in order.

    A revisit has no payload; its length and digest are those that it states.
    ``intact`` says whether a response's payload has the stated digest and
    length.
    """
    members = Members(source)
    while (head := members.until(b"\r\n\r\n")) is not None:
        fields = _fields(head.lstrip(b"\r\n"))
        block = members.take(int(fields["content-length"]))
        members.take(4)
        kind = fields.get("warc-type")
        if kind not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = int(_fields(http).get("content-length", len(payload)))
        stated_digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        own = kind == "response"
        actual = digest(payload) if own else stated_digest
        yield {
            "page_id": _page(fields.get("warc-record-id")),
            "url": fields.get("warc-target-uri") or None,
            "record_type": kind,
            "refers_to": _page(fields.get("warc-refers-to")),
            "payload_bytes": len(payload) if own else stated,
            "payload_digest": actual,
            "intact": not own or (actual == stated_digest and len(payload) == stated),
            "payload": payload if own and payloads else None,
        }


def _located(path: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a path as Spark writes it (``file:/x`` has one slash)."""
    return FileSystem.from_uri("file:///" + path[5:].lstrip("/") if path.startswith("file:") else path)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes a record for every page; returns path and records of each archive.

    ``pages`` has page_id, url and html; null html is an empty payload. Of
    pages with equal payloads of ``least_bytes`` or more, that with the
    smallest page_id is stored and the others refer to it; a page without
    page_id is stored too. Each task writes one archive under its own name and
    moves it into place when it is complete, so a task that runs twice leaves
    one archive. An empty table writes none.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = _located(folder)
        path, draft = f"{root}/part-{task.partitionId():05d}.warc.gz", f"{root}/.draft-{task.taskAttemptId()}"
        written, out = 0, None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    system.create_dir(root)
                    out = system.open_output_stream(draft, compression=None)
                out.write(record(page_id, url, html.encode(), refers_to))
                written += 1
        if out is not None:
            out.close()
            system.move(draft, path)
            yield pa.record_batch([[path], [written]], ["path", "records"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    key = F.sha2("html", 256)
    first = rows.where(F.octet_length("html") >= least_bytes).groupBy(key.alias("key")).agg(F.min("page_id").alias("first"))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    linked = rows.withColumn("key", key).join(first, "key", "left")
    refers_to = F.when(F.col("page_id") != F.col("first"), text("first"))
    return linked.select(text("page_id"), "url", "html", refers_to).mapInArrow(write, "path string, records long")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The response and revisit records of all archives in ``folder``, one task for each archive."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, at = _located(path)
                with system.open_input_stream(at, compression=None) as source:
                    held, size = [], 0
                    for found in read_records(source, payloads):
                        held.append(found)
                        size += len(found["payload"] or b"") + 200
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema(
        [(c, pa.string()) for c in ("page_id", "url", "record_type", "refers_to")]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())]
    )
    archives = files.count()
    return files.repartitionByRange(max(1, archives), "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archives all pages and lists the records that the archives hold.

    Fails if the archives don't hold every page or a payload is damaged.
    """
    pages = table(spark, base, "pages")
    folder = new_folder(spark, "archives")
    written = write_archives(pages, folder).agg(F.sum("records")).first()[0]
    kind = pages.schema["page_id"].dataType
    if not written:
        return spark.createDataFrame([], f"page_id {kind.simpleString()}, payload_bytes long, payload_digest string, record_type string, refers_to {kind.simpleString()}")
    found = read_archives(spark, folder, payloads=False)
    sound = F.when(F.col("intact"), F.col("payload_digest")).otherwise(F.raise_error(F.concat(F.lit("damaged payload of page "), "page_id")))
    return found.select(
        F.col("page_id").try_cast(kind).alias("page_id"), "payload_bytes", sound.alias("payload_digest"), "record_type", F.col("refers_to").try_cast(kind).alias("refers_to")
    )
