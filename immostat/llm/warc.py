"""WARC archives as a data source.

``register(spark)`` makes ``format("warc")`` known. Reading plans tasks by file,
checks filters on record headers before a payload is touched, and leaves payloads
compressed unless the requested schema has a ``payload`` column. Writing puts each
record into a gzip member that states its own length, so a reader can step over it.
"""

from __future__ import annotations

import gzip
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from immostat.session import scratch_dir, table_path

COLUMNS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "target_uri": pa.string(),
    "payload_digest": pa.string(),
    "refers_to": pa.string(),
    "payload_length": pa.int64(),
    "payload": pa.binary(),
}
SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_length long, payload binary"
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
# Headers whose value is an identifier in angle brackets.
BRACKETED = ("record_id", "refers_to")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BATCH_BYTES = 8 << 20
TASK_BYTES = 128 << 20
HEAD_BYTES = 4096
# Gzip header with an extra field: "sl" holds the lengths of the member and of its content.
MEMBER = struct.Struct("<4sIBBH2sHII")
UNSAFE = re.compile(r"[\x00-\x20%\x7f<>]")


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"[a-z][a-z0-9+.-]*:", path) else (fs.LocalFileSystem(), path)


def quoted(value: str) -> str:
    """A header value without characters that would end or split the header line."""
    return UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", value)


def unquoted(value: str) -> str:
    return re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), value)


def member(content: bytes, level: int = 4) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(content) + packer.flush()
    head = MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, MEMBER.size + len(body) + 8, len(content))
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def record(row: dict) -> bytes:
    """One WARC record, dated now. A revisit keeps the HTTP header of its page, with the length, but no payload.

    A record without an id gets a random one, as the format demands an id.
    """
    row = row | {"record_id": row["record_id"] or f"urn:uuid:{uuid.uuid4()}"}
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    lines = [f"{HEADERS[k]}: <{quoted(row[k])}>" if k in BRACKETED else f"{HEADERS[k]}: {quoted(row[k])}" for k in HEADERS if row[k] is not None]
    lines.append(f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    head = "\r\n".join(["WARC/1.1", *lines, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first line has no name."""
    pairs = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(file) -> Iterator[tuple[bytes, object]]:
    """For each record of a file its first bytes, with both headers, and a function that gives all of it."""
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        start = file.read(HEAD_BYTES)
        if start[:2] == b"\x1f\x8b":
            own = start[3] == 4 and len(start) > MEMBER.size and MEMBER.unpack_from(start)[5] == b"sl"
            if own:
                length = MEMBER.unpack_from(start)[7]
                head = zlib.decompressobj(31).decompress(start, HEAD_BYTES)

                def whole(at=at, length=length):
                    file.seek(at)
                    return gzip.decompress(file.read(length))
            else:  # members of other writers end where unpacking ends
                unpack, parts, length = zlib.decompressobj(31), [], 0
                while start and not unpack.eof:
                    parts.append(unpack.decompress(start))
                    length += len(start)
                    start = b"" if unpack.eof else file.read(BATCH_BYTES)
                length -= len(unpack.unused_data)
                content = b"".join(parts)
                head, whole = content, lambda content=content: content
        else:
            while b"\r\n\r\n" not in start and (more := file.read(HEAD_BYTES)):
                start += more
            top = start.find(b"\r\n\r\n") + 4
            length = top + int(fields(start[:top])["content-length"]) + 4
            head = start

            def whole(at=at, length=length):
                file.seek(at)
                return file.read(length)

        yield head, whole
        at += length


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Reads the columns of ``schema``; a record that fails a header filter is passed over undecoded."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.wanted = path, schema.names, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | StringStartsWith) and f.attribute[0] in HEADERS:
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files in tasks of about 128 MB; larger files have a task of their own."""
        store, root = filesystem(self.path)
        found = [x for x in store.get_file_info(fs.FileSelector(root, recursive=True)) if x.path.endswith((".warc", ".warc.gz"))]
        tasks, size = [], 0
        for x in sorted(found, key=lambda x: x.path):
            if not tasks or size + x.size > TASK_BYTES:
                tasks.append(Files([]))
                size = 0
            tasks[-1].paths.append(x.path)
            size += x.size
        return tasks or [Files([])]

    def fits(self, row: dict) -> bool:
        for f in self.wanted:
            value = row[f.attribute[0]]
            if value is None:
                return False
            if isinstance(f, In):
                if value not in f.value:
                    return False
            elif isinstance(f, StringStartsWith):
                if not value.startswith(f.value):
                    return False
            elif value != f.value:
                return False
        return True

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = filesystem(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for start, whole in records(file):
                    if start.count(b"\r\n\r\n") < 2:
                        start = whole()
                    head, _, rest = start.partition(b"\r\n\r\n")
                    header = fields(head)
                    row = {k: unquoted(header[x.lower()]) if x.lower() in header else None for k, x in HEADERS.items()}
                    row |= {k: row[k].removeprefix("<").removesuffix(">") for k in BRACKETED if row[k]}
                    if not self.fits(row):
                        continue
                    http = rest.startswith(b"HTTP/")
                    inner, _, _ = rest.partition(b"\r\n\r\n") if http else (b"", b"", b"")
                    row["payload_length"] = int(fields(inner).get("content-length") or 0) if http else int(header["content-length"])
                    if "payload" in self.columns and row["record_type"] != "revisit":
                        skip = len(head) + 4 + (len(inner) + 4 if http else 0)
                        row["payload"] = whole()[skip:-4]
                        size += len(row["payload"])
                    rows.append(row)
                    if size > BATCH_BYTES or len(rows) == 10_000:
                        yield self.batch(rows)
                        rows, size = [], 0
        if rows:
            yield self.batch(rows)

    def batch(self, rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], COLUMNS[c]) for c in self.columns], self.columns)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Writes one file a task. Files carry the ending ``.open`` until the whole job has ended well."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, root = filesystem(self.path)
        store.create_dir(root, recursive=True)
        path = f"{root}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz.open"
        with store.open_output_stream(path, compression=None) as file:
            for batch in batches:
                for row in range(batch.num_rows):
                    file.write(member(record({c: batch[c][row].as_py() for c in COLUMNS})))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = filesystem(self.path)
        for m in messages:
            store.move(m.path, m.path.removesuffix(".open"))

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = filesystem(self.path)
        for m in messages:
            if m:
                store.delete_file(m.path)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are only added to; write with mode('append')")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes ``format("warc")`` known to the session and lets filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def base32(payload: str) -> Column:
    """The SHA-1 of a binary column in the base32 form that WARC headers use.

    Five hexadecimal digits hold the same 20 bits as four base32 digits.
    """
    groups = [F.conv(F.substring(F.sha1(payload), 1 + 5 * i, 5), 16, 10).cast("int") for i in range(8)]
    digit = lambda bits, shift: F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
    return F.concat(*[digit(bits, shift) for bits in groups for shift in (15, 10, 5, 0)])


def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """WARC records of ``pages``; of equal payloads, only the one with the largest ``page_id`` is kept in full.

    The others become revisits of it. Payloads under ``min_revisit_bytes`` are
    always kept. A null text is an empty payload, a null address is left out of
    the header. Rows that repeat a ``page_id`` are all written; an empty table gives
    no records; extra columns are ignored. Digests are compared, not texts, so no text is shuffled for the
    search.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    light = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n")).where(F.col("n") >= min_revisit_bytes)
    latest = light.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = light.join(latest, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()
    return (
        pages.select("page_id", "url", payload.alias("payload"))
        .join(revisits, "page_id", "left")
        .select(
            F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
            F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
            F.col("url").alias("target_uri"),
            F.concat(F.lit("sha1:"), base32("payload")).alias("payload_digest"),
            F.concat(F.lit("urn:page:"), "refers_to").alias("refers_to"),
            F.octet_length("payload").cast("long").alias("payload_length"),
            F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        )
    )


def checked(records: DataFrame) -> DataFrame:
    """``records`` with length and digest taken from the payload itself, where there is one.

    ``intact`` tells whether the record's headers state the same. Revisits have no
    payload; theirs are the headers' values.
    """
    own = records.withColumn("_length", F.octet_length("payload").cast("long")).withColumn("_digest", F.concat(F.lit("sha1:"), base32("payload")))
    length, digest = F.coalesce("_length", "payload_length"), F.coalesce("_digest", "payload_digest")
    intact = length.eqNullSafe(F.col("payload_length")) & digest.eqNullSafe(F.col("payload_digest"))
    return own.select("record_id", "record_type", "target_uri", "refers_to", length.alias("payload_length"), digest.alias("payload_digest"), intact.alias("intact"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives in shared storage, reads them back and checks every payload."""
    register(spark)
    path = scratch_dir(spark, "archives")
    page_records(spark.read.parquet(table_path(folder, "pages"))).write.format("warc").mode("append").save(path)
    number = lambda name: F.substring_index(name, ":", -1).try_cast("long")
    return checked(spark.read.format("warc").load(path)).select(
        number("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
        "intact",
    )
