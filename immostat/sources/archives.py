"""Zipped source files: text-member extraction, size check and header parsing.

ZIP is not splittable, so parallelism is per archive: archives are spread over
tasks, and ``mapInArrow`` opens each inside one and streams its text member out as Arrow record
batches of bounded size. Everything after that (header parsing, column mapping,
department filter, partitioned write) is plain Spark.

Archives come as rows with their ``content``, or as rows with a ``path`` alone (see
``archive_files``). The latter are read from storage by ranges, as the ZIP directory
asks for them, so their size is not limited by what fits a row.
"""

from __future__ import annotations

import codecs
import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat import config
from immostat.functions import normalize_name_col
from immostat.session import open_file

LINES_SCHEMA = "path string, member string, size long, line_no long, line string"
MEMBERS_SCHEMA = "path string, member string, size long"
CHECKED_SCHEMA = "path string, member string, size long, header string, fault string"

# Bytes read from a member per step; lines are emitted per step.
_CHUNK_BYTES = 8 << 20

# UTF-8 byte-order mark; dropped from the start of a member, as Spark's CSV reader does.
_BOM = b"\xef\xbb\xbf"


def _text_member(zf: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    """First member, in archive order, whose name ends in '.txt' (any case)."""
    for info in zf.infolist():
        if not info.is_dir() and info.filename.lower().endswith(".txt"):
            return info
    return None


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``length`` and ``modification_time`` of every ZIP file under a folder (or of one file), without its content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "length", F.col("modificationTime").alias("modification_time")).where(F.lower("path").endswith(".zip"))


def _opened(batch: pa.RecordBatch) -> Iterator[tuple[str, zipfile.ZipFile | None, zipfile.ZipInfo | None]]:
    """Path, opened archive and text member (both None if there is no such thing) of each row."""
    contents = batch.column("content") if "content" in batch.schema.names else [None] * batch.num_rows
    for path, content in zip(batch.column("path").to_pylist(), contents, strict=True):
        with io.BytesIO(content.as_py() or b"") if content is not None else open_file(path) as file:
            try:
                zf = zipfile.ZipFile(file)
            except zipfile.BadZipFile:
                yield path, None, None
                continue
            yield path, zf, _text_member(zf)


_LINES_ARROW = pa.schema(
    [("path", pa.string()), ("member", pa.string()), ("size", pa.int64()), ("line_no", pa.int64()), ("line", pa.string())]
)
_MEMBERS_ARROW = pa.schema([("path", pa.string()), ("member", pa.string()), ("size", pa.int64())])


def _lines_batch(path, member, size, start, lines) -> pa.RecordBatch:
    n = len(lines)
    return pa.RecordBatch.from_pydict(
        {
            "path": [path] * n,
            "member": [member] * n,
            "size": [size] * n,
            "line_no": list(range(start, start + n)),
            "line": [ln.decode("utf-8", errors="strict") for ln in lines],
        },
        schema=_LINES_ARROW,
    )


def _marker_batch(path, member=None, size=None, fault=None) -> pa.RecordBatch:
    """A row without a line number: what an archive lacks, or what is wrong with its text (in ``line``)."""
    return pa.RecordBatch.from_pydict(
        {"path": [path], "member": [member], "size": [size], "line_no": [None], "line": [fault]}, schema=_LINES_ARROW
    )


# What reading a damaged, encrypted or oddly compressed member, or one that is not UTF-8, raises.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, NotImplementedError, UnicodeDecodeError)


def _extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, zf, info in _opened(batch):
            if info is None:
                yield _marker_batch(path)
                continue
            try:
                yield from _member_lines(path, zf, info)
            except _UNREADABLE as e:
                yield _marker_batch(path, info.filename, info.file_size, f"unreadable text member ({type(e).__name__})")


def _member_lines(path, zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[pa.RecordBatch]:
    line_no, rest, first = 1, b"", True
    with zf.open(info) as fh:
        while chunk := fh.read(_CHUNK_BYTES):
            if first:
                chunk, first = chunk.removeprefix(_BOM), False
            parts = (rest + chunk).split(b"\n")
            rest = parts.pop()
            if parts:
                yield _lines_batch(path, info.filename, info.file_size, line_no, parts)
                line_no += len(parts)
    if rest:
        yield _lines_batch(path, info.filename, info.file_size, line_no, [rest])
    elif line_no == 1:
        yield _marker_batch(path, info.filename, info.file_size, "empty text member")


def _extract_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for path, zf, info in _opened(batch):
            if info is None:
                continue
            head = b""
            try:
                with zf.open(info) as fh:
                    while b"\n" not in head and (chunk := fh.read(64 << 10)):
                        head += chunk
                out.append(_lines_batch(path, info.filename, info.file_size, 1, [head.removeprefix(_BOM).split(b"\n", 1)[0]]))
            except _UNREADABLE:
                continue
        if out:
            yield pa.Table.from_batches(out, schema=_LINES_ARROW).combine_chunks().to_batches()[0]
        else:
            yield pa.RecordBatch.from_pydict({f.name: [] for f in _LINES_ARROW}, schema=_LINES_ARROW)


def _check_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads every text member to its end, without keeping more of it than the first line."""
    for batch in batches:
        for path, zf, info in _opened(batch):
            header, fault = None, None
            if info is None:
                fault = "no .txt member"
            else:
                try:
                    header = _checked_header(zf, info)
                    fault = "empty text member" if header is None else None
                except _UNREADABLE as e:
                    fault = f"unreadable text member ({type(e).__name__})"
            row = {"path": [path], "member": [info and info.filename], "size": [info and info.file_size], "header": [header], "fault": [fault]}
            yield pa.RecordBatch.from_pydict(row, schema=_CHECKED_ARROW)


_CHECKED_ARROW = pa.schema([("path", pa.string()), ("member", pa.string()), ("size", pa.int64()), ("header", pa.string()), ("fault", pa.string())])


def _checked_header(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> str | None:
    """First line of a member that is UTF-8 all through; None for an empty one."""
    decoder, header, ended = codecs.getincrementaldecoder("utf-8-sig")(), "", False
    with zf.open(info) as fh:
        while chunk := fh.read(_CHUNK_BYTES):
            text = decoder.decode(chunk)
            if not ended:
                line, end, _ = text.partition("\n")
                header, ended = header + line, bool(end)
        decoder.decode(b"", final=True)
    return header if header or ended else None


def _extract_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"path": [], "member": [], "size": []}
        for path, zf, info in _opened(batch):
            if info is not None:
                rows["path"].append(path)
                rows["member"].append(info.filename)
                rows["size"].append(info.file_size)
        yield pa.RecordBatch.from_pydict(rows, schema=_MEMBERS_ARROW)


def spread(archives: DataFrame) -> DataFrame:
    """The archives dealt over tasks, so that they are unzipped in parallel.

    These are as many as a shuffle has, but for a few archives no more than two for each: every
    task reports to the driver, and a stream lands many small batches.
    """
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, min(tasks, 2 * archives.select("path").count()))
    return archives.select(*[c for c in ("path", "content") if c in archives.columns]).repartition(tasks, "path")


def checked_members(archives: DataFrame) -> DataFrame:
    """(path, member, size, header, fault) for every archive, its text member read through once.

    ``fault`` says what is wrong with an archive whose lines can't be used: no text
    member, an empty one, or one that is damaged or not UTF-8.
    """
    return spread(archives).mapInArrow(_check_members, CHECKED_SCHEMA)


def extracted(archives: DataFrame) -> DataFrame:
    """Lines of each archive's text member, plus one marker row (line_no NULL)
    for each archive without one (member NULL too) or with an empty or
    unreadable one, whose fault then stands in ``line``."""
    return spread(archives).mapInArrow(_extract_lines, LINES_SCHEMA)


def archive_lines(archives: DataFrame) -> DataFrame:
    """(path, member, size, line_no, line) for every line of every text member."""
    return extracted(archives).where(F.col("line_no").isNotNull())


def header_lines(archives: DataFrame) -> DataFrame:
    """(path, member, size, line_no = 1, line) with only the first line of each
    text member: reads up to the first line end instead of the whole member."""
    return spread(archives).mapInArrow(_extract_headers, LINES_SCHEMA)


def archives_without_text(archives: DataFrame) -> DataFrame:
    """Paths of archives that hold no '.txt' member."""
    members = text_members(archives)
    return archives.select("path").join(members, "path", "left_anti")


def text_members(archives: DataFrame) -> DataFrame:
    """(path, member, size) of each archive's text member, read from the ZIP directory only."""
    return spread(archives).mapInArrow(_extract_members, MEMBERS_SCHEMA)


def size_check(members: DataFrame, min_bytes: int = config.MIN_TEXT_BYTES) -> DataFrame:
    """(path, member, size, ok): ok when the text member has at least ``min_bytes``."""
    return members.select("path", "member", "size", (F.col("size") >= F.lit(min_bytes)).alias("ok"))


def required_in(names: Column, required: tuple[str, ...] = config.REQUIRED_COLUMNS) -> Column:
    """Those of the required columns that an array of names lacks, in the required order."""
    return F.filter(F.array(*[F.lit(c) for c in required]), lambda x: ~F.array_contains(names, x))


def header_fields(lines: DataFrame) -> DataFrame:
    """(path, position, header, name) for each field of each member's first line.

    The line is split on '|' if it holds one, else on ','; one pair of
    surrounding double quotes is stripped from a field.
    """
    first = lines.where(F.col("line_no") == 1)
    sep = F.when(F.col("line").contains("|"), F.lit(r"\|")).otherwise(F.lit(","))
    fields = first.select("path", F.posexplode(F.split(F.col("line"), sep, -1)).alias("_pos", "_raw"))
    header = F.regexp_replace(F.col("_raw"), r'^"(.*)"$', "$1")
    return fields.select(
        "path",
        (F.col("_pos") + 1).cast("int").alias("position"),
        header.alias("header"),
        normalize_name_col(header).alias("name"),
    )


def required_columns_check(lines: DataFrame, required: tuple[str, ...] = config.REQUIRED_COLUMNS) -> DataFrame:
    """(path, missing, ok) per archive with a text member; missing in required order."""
    names = header_fields(lines).groupBy("path").agg(F.collect_set("name").alias("_names"))
    missing = required_in(F.col("_names"), required)
    return names.select("path", missing.alias("missing"), (F.size(missing) == 0).alias("ok"))
