"""Web archives: write pages as WARC records, give every record its own gzip member, read by offset.

Spark writes an archive as one gzip stream per file (a record ends with two
line breaks, which is the writer's separator). Such a file can only be read
from its start. The normaliser inflates each file once, streams every record
into a gzip member of its own and returns a sidecar index of offsets, from
which any record can be read alone and reads spread over the cluster.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.staging import own_key, stage

RECORD_END = "\r\n\r\n"
CHUNK = 1 << 20
READ_BLOCK = 32 << 20
RECORD_NAME = "urn:x-page:"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, target_uri string"


def find_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload another page with a larger ``page_id`` has too.

    Payloads are compared by SHA-1 and size; those under ``min_bytes`` are left alone.
    """
    sizes = pages.select("page_id", F.sha1(_payload()).alias("digest"), F.octet_length(_payload()).alias("n")).where(F.col("n") >= min_bytes)
    kept = sizes.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    kept = kept.select(own_key("digest").alias("digest"), "refers_to")
    return sizes.join(kept, "digest").where(F.col("page_id") < F.col("refers_to")).select("page_id", "digest", "refers_to").distinct()


def _payload():
    return F.coalesce(F.col("html"), F.lit("")).cast("binary")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for every row of ``pages(page_id, url, html)`` to gzip files under ``path``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest ``page_id`` is a response and the others revisit it without storing
    the payload again. NULL html is an empty payload, a NULL url becomes the
    record's own name. Every row is a record, also if rows share a ``page_id``.
    """
    revisits = stage(find_revisits(pages, min_bytes), "revisits")
    rows = pages.select("page_id", "url", "html", F.sha1(_payload()).alias("digest")).join(revisits, ["page_id", "digest"], "left")
    name = F.concat(F.lit(RECORD_NAME), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    uri = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), name)
    payload = F.coalesce("html", F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload), F.lit("\r\n\r\n"))
    again = F.col("refers_to").isNotNull()
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), name,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.sha1(payload.cast("binary")),
        F.when(
            again,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <" + RECORD_NAME),
                F.col("refers_to").cast("string"), F.lit(">"),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
    )
    block = F.when(again, http).otherwise(F.concat(http, payload))
    record = F.concat(header, F.octet_length(block), F.lit("\r\n\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path in it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


class _Stream:
    """Bytes of a gzip file of one or many members, inflated as they are asked for."""

    def __init__(self, source):
        self.source, self.inflater, self.ready = source, zlib.decompressobj(31), b""

    def more(self) -> bool:
        """Inflate further input; False at the end of the file."""
        while True:
            data = self.inflater.unconsumed_tail or self.inflater.unused_data
            if self.inflater.eof:
                self.inflater = zlib.decompressobj(31)
            data = data or self.source.read(CHUNK)
            if not data:
                return False
            out = self.inflater.decompress(data, CHUNK)
            if out:
                self.ready += out
                return True

    def head(self) -> bytes | None:
        """The next record's header up to its blank line; None at the end."""
        self.ready = self.ready.lstrip(b"\r\n")
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.ready.strip():
                    raise ValueError("the archive ends inside a record header")
                return None
            self.ready = self.ready.lstrip(b"\r\n")
        head, self.ready = self.ready[: end + 4], self.ready[end + 4 :]
        return head

    def body(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self.more():
                raise ValueError("the archive ends inside a record")
            part, self.ready = self.ready[:length], self.ready[length:]
            length -= len(part)
            yield part


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if ":" in line)}


def normalize_archives(spark: SparkSession, source: str, target: str, level: int = 6) -> DataFrame:
    """Rewrite the gzip archives under ``source`` with one member for each record.

    New archives go to ``target`` and the offset index to ``target/index``,
    which is returned. A task that runs again writes new files, and the index
    names only those of the attempt that counted, so a lost executor leaves no
    wrong entry. Memory is bounded by the chunk size, not by records or files.
    """
    _, inside = _open(target)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = _open(path)
            place, _ = _open(target)
            place.create_dir(inside, recursive=True)
            archive = f"{name.rpartition('/')[2].partition('.')[0]}-{uuid.uuid4().hex[:8]}.warc.gz"
            rows: list[tuple] = []
            with store.open_input_stream(name, compression=None) as raw, place.open_output_stream(f"{inside}/{archive}", compression=None) as out:
                records, offset = _Stream(raw), 0
                while head := records.head():
                    fields = _fields(head)
                    member, length = zlib.compressobj(level, zlib.DEFLATED, 31), 0
                    for part in chain([head], records.body(int(fields["content-length"])), [RECORD_END.encode()]):
                        packed = member.compress(part)
                        out.write(packed)
                        length += len(packed)
                    packed = member.flush()
                    out.write(packed)
                    length += len(packed)
                    rows.append((archive, offset, length, fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri")))
                    offset += length
                    if len(rows) == 10_000:
                        yield _batch(rows)
                        rows = []
            if rows:
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        names = ["archive", "offset", "length", "record_id", "record_type", "target_uri"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files.mapInArrow(rewrite, INDEX_SCHEMA).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}/index")


def read_records(index: DataFrame, target: str) -> DataFrame:
    """Read every indexed record and return what it says about its payload.

    ``page_id``, ``record_type``, ``payload_bytes``, ``payload_digest`` and
    ``refers_to``. A response's size and digest are computed from the payload
    read; a revisit has its own from its headers.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    number = lambda name: int(name.strip("<>").removeprefix(RECORD_NAME)) if name and name.strip("<>") != RECORD_NAME else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, inside = _open(target)
        current, source = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*[batch.column(i).to_pylist() for i in range(3)]):
                if archive != current:
                    if source:
                        source.close()
                    current, source = archive, place.open_input_file(f"{inside}/{archive}")
                source.seek(offset)
                record = _Stream(_Part(source, length))
                fields = _fields(record.head())
                left = int(fields["content-length"])
                http = b""
                digest, size = hashlib.sha1(), 0
                for part in record.body(left):
                    if http is not None:
                        http += part
                        if (end := http.find(b"\r\n\r\n")) < 0:
                            continue
                        told, part, http = _fields(http[: end + 4]), http[end + 4 :], None
                    digest.update(part)
                    size += len(part)
                if fields["warc-type"] == "revisit":
                    found = int(told["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                else:
                    found = size, digest.hexdigest()
                rows.append((number(fields["warc-record-id"]), *found, fields["warc-type"], number(fields.get("warc-refers-to"))))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
        if source:
            source.close()

    total = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    blocks = index.select("archive", "offset", "length").repartition(
        max(1, int(total // READ_BLOCK) + 1, min(index.sparkSession.sparkContext.defaultParallelism, int(total >> 20))),
        "archive", F.floor(F.col("offset") / (4 << 20)),
    )
    return blocks.sortWithinPartitions("archive", "offset").mapInArrow(read, schema)


class _Part:
    """The next ``length`` bytes of an open file."""

    def __init__(self, source, length: int):
        self.source, self.left = source, length

    def read(self, size: int) -> bytes:
        data = self.source.read(min(size, self.left))
        self.left -= len(data)
        return data
