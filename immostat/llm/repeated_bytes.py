"""Removes strings of bytes that an earlier document of the collection has already.

Candidates are found by comparing keys of short runs of windows. The runs that
then remain open are sorted, in small buckets, by building the sorted order of all
their suffixes column by column: each round puts one more symbol in front of every
suffix and re-sorts by it, as the Burrows-Wheeler transform of a collection is built.
Windows that begin alike then stand next to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from immostat.llm.hashing import BYTE_VALUES, Hashes, chunks, text_bytes
from immostat.llm.occurrences import DEALT, SETTLED, Parts, covered, repeated_parts, with_parts
from immostat.llm.payloads import packed, unpacked
from immostat.llm.tables import documents, id_and_text, saved, shuffle_partitions

WINDOW = 50
# Windows are grouped by the least hash among the strings of this length in them.
SEED = 20
# Suffixes sorted at a time, unless one key has more. Few enough for the processor's cache.
SORT_AT = 100_000


def least_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` consecutive values."""
    span = 1
    while span * 2 <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (n - span)], values[n - span :]) if n > span else values


def seeded(data: np.ndarray, offsets: np.ndarray, hashes: Hashes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, key and text of each group of neighbouring windows with one seed."""
    none = np.zeros(0, np.int64)
    if len(data) < size:
        return none, none, none.astype(np.uint64), none
    seed = min(SEED, size)
    at = np.arange(len(data) - seed + 1)
    keys = least_of_next(hashes.of(at, at + seed), size - seed + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text[: len(keys)] == text[size - 1 :])
    keys, text = keys[starts], text[starts]
    # A group is at most as long as windows can share one place of a seed.
    new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(starts)]
    heads = np.flatnonzero(new)
    counts = np.diff(np.append(heads, len(starts)))
    pieces = -(-counts // (size - seed + 1))
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(heads, pieces) + within * (size - seed + 1)
    counts = np.minimum(np.repeat(heads + counts, pieces) - first, size - seed + 1)
    return starts[first], counts, keys[first], text[first]


def seeded_parts(size: int):
    def parts_of(batch: pa.RecordBatch) -> Parts:
        data, offsets = text_bytes(batch["text"])
        hashes = Hashes(BYTE_VALUES[data])
        starts, counts, keys, text = seeded(data, offsets, hashes, size)
        return batch["doc_id"].to_numpy()[text], starts - offsets[text], counts, keys, hashes.of(starts, starts + counts + (size - 1))

    return parts_of


def sorted_suffixes(strings: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the suffixes of a collection of strings start, in sorted order, the empty ones left out.

    Column by column from the right: ``order`` holds the suffixes of up to k symbols,
    and the symbol before each of them is the transform. Sorting it stably gives the
    suffixes that are one symbol longer. A string's end sorts before all symbols.
    """
    first = np.append(0, ends[:-1])
    ends, strings = ends.astype(np.int32), strings.astype(np.int16)
    order, before = ends, strings[ends - 1]
    starting = np.zeros(len(strings) + 1, bool)
    starting[first] = True
    for _ in range(int((ends - first).max(initial=0))):
        longer = np.argsort(before, kind="stable")
        longer = longer[np.searchsorted(before[longer], 0) :]
        order = np.concatenate([ends, order[longer] - 1])
        before = strings[order - 1]
        before[len(ends) :][starting[order[len(ends) :]]] = -1
    return order[len(ends) :]


def later_windows(doc_ids: np.ndarray, strings: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows that a string of a document with a smaller id holds too."""
    string = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
    order = sorted_suffixes(strings, ends)
    order = order[order + size <= ends[string[order]]]
    if not len(order):
        return order
    windows = np.lib.stride_tricks.sliding_window_view(strings, size)
    new = np.ones(len(order), bool)
    for a in range(1, len(order), 100_000):
        b = min(a + 100_000, len(order))
        new[a:b] = (windows[order[a:b]] != windows[order[a - 1 : b - 1]]).any(axis=1)
    heads, docs = np.flatnonzero(new), doc_ids[string[order]]
    least = np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(order))))
    return np.sort(order[docs > least])


def open_strings(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the parts that need a closer look, dealt out by the same keys as before."""
    for batch in batches:
        for chunk in chunks(batch):
            data, offsets = text_bytes(chunk["text"])
            row = np.repeat(np.arange(chunk.num_rows), chunk["places"].value_lengths().to_numpy())
            places = chunk["places"].flatten().to_numpy().astype(np.int64)
            starts = places + offsets[row]
            lengths = chunk["numbers"].flatten().to_numpy().astype(np.int64) + (size - 1)
            seed = min(SEED, size)
            at = np.arange(len(data) - seed + 1)
            keys = least_of_next(Hashes(BYTE_VALUES[data]).of(at, at + seed), size - seed + 1)[starts]
            bucket = fine_bucket(keys, buckets)
            doc_ids = chunk["doc_id"].to_numpy()[row]
            rows = []
            for b in np.unique(bucket):
                own = np.flatnonzero(bucket == b)
                n = lengths[own]
                ends = np.cumsum(n)
                text = data[np.repeat(starts[own] - ends + n, n) + np.arange(ends[-1])]
                strings = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(np.append(0, ends).astype(np.int32).tobytes()), pa.py_buffer(text.tobytes())])
                rows.append((int(b), packed(doc_id=pa.array(doc_ids[own]), place=pa.array(places[own]), key=pa.array(keys[own]), string=strings)))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "payload"])


def fine_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys % np.uint64(buckets)).astype(np.int32)


def compare_strings(table: pa.Table, size: int) -> pa.Table:
    """Windows of a bucket's strings that an earlier document has, as parts. Keys are taken a few at a time."""
    batches = pa.Table.from_batches([unpacked(x.as_py()) for x in table["payload"]])
    batches = batches.take(pa.array(np.argsort(batches["key"].to_numpy(), kind="stable"))).combine_chunks()
    keys, strings = batches["key"].to_numpy(), batches["string"].combine_chunks()
    data, offsets = text_bytes_of(strings)
    new_key = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    # Cuts between keys, at every SORT_AT bytes or so.
    cuts = new_key[np.flatnonzero(np.diff(offsets[new_key] // SORT_AT, prepend=-1))]
    doc_ids, places = batches["doc_id"].to_numpy(), batches["place"].to_numpy()
    found = [(np.zeros(0, np.int64),) * 3]
    for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True):
        ends = offsets[a + 1 : b + 1] - offsets[a]
        starts = later_windows(doc_ids[a:b], data[offsets[a] : offsets[b]], ends, size)
        string = np.searchsorted(ends, starts, side="right")
        heads = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(string) != 0))[: len(starts)])
        place = places[a:b][string] + starts - np.append(0, ends)[string]
        found.append((doc_ids[a:b][string][heads], place[heads], np.diff(np.append(heads, len(starts)))))
    doc_id, place, n = map(np.concatenate, zip(*found, strict=True))
    yes, no = np.ones(len(n), bool), np.zeros(len(n), bool)
    return pa.table({"doc_id": pa.array(doc_id, pa.int64()), "place": pa.array(place, pa.int32()), "n": pa.array(n, pa.int32()), "repeated": yes, "open": no})


def text_bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary array that need not be text."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    return np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def repeated_strings(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` (``doc_id`` and ``text``) with the windows of ``size`` bytes that also start in an earlier document.

    ``places`` has the first byte of each group of neighbouring windows, ``numbers``
    how many there are. Earlier means a smaller ``doc_id``; rows without one are
    neither compared nor marked.
    """
    known, buckets = docs.where("doc_id is not null"), shuffle_partitions(docs.sparkSession)
    parts = saved(repeated_parts(known, seeded_parts(size), later_documents=True), "strings")
    closer = (
        with_parts(known, parts.where("open"), "inner")
        .mapInArrow(lambda batches: open_strings(batches, size, buckets), DEALT)
        .groupBy("bucket")
        .applyInArrow(lambda table: compare_strings(table, size), SETTLED)
    )
    return with_parts(docs, parts.where("repeated").unionByName(closer))


def kept_bytes(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int | None, int, int, int, bytes]]:
    """Per document its id, its bytes, how many are removed in how many runs, and the others."""
    data, offsets = text_bytes(batch["text"])
    gone = covered(batch, offsets[:-1], size, len(data))
    for doc_id, a, b in zip(batch["doc_id"].to_pylist(), offsets, offsets[1:], strict=False):
        own = gone[a:b]
        runs = int(np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1))
        yield doc_id, int(b - a), int(np.count_nonzero(own)), runs, data[a:b][~own].tobytes()


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document, how many an earlier document has already, and a digest of the others."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                rows = [(*x[:4], hashlib.sha256(x[4]).hexdigest()) for x in kept_bytes(chunk, WINDOW)]
                kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}
                yield pa.RecordBatch.from_pydict({k: pa.array([r[j] for r in rows], kind) for j, (k, kind) in enumerate(kinds.items())})

    found = repeated_strings(id_and_text(documents(spark, folder)))
    return found.mapInArrow(digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
