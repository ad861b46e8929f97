"""Finding parts of texts that occur more than once, by comparing keys instead of texts.

A part stands for neighbouring windows of a text. Its ``key`` is shared by every
part that could hold an equal window, its ``extent`` only by parts that are equal
from end to end. Parts are dealt out by key. Those with an equal extent are settled
at once; where a key has several extents, one part of each stays open for a closer look.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.llm.hashing import chunks
from immostat.llm.payloads import packed, unpacked
from immostat.llm.tables import shuffle_partitions

DEALT = "bucket int, payload binary"
SETTLED = "doc_id long, place int, n int, repeated boolean, open boolean"
# Parts collected before they are sent on.
SEND_AT = 1_000_000
COLUMNS = ("doc_id", "place", "n", "key", "extent", "repeated")

# doc_id, place, n (windows of the part), key, extent
Parts = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def classes(columns: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The parts by key, extent, document and place, with marks for the first of each key and of each extent."""
    order = np.lexsort((columns["place"], columns["doc_id"], columns["extent"], columns["key"]))
    columns = {k: v[order] for k, v in columns.items()}
    new_key = np.append(True, columns["key"][1:] != columns["key"][:-1])[: len(order)]
    return columns, new_key, new_key | np.append(True, columns["extent"][1:] != columns["extent"][:-1])[: len(order)]


def mark_repeated(columns: dict[str, np.ndarray], first: np.ndarray, later_documents: bool) -> np.ndarray:
    """Marks parts with an equal one elsewhere, or only those with one in a document before theirs.

    Returns which parts have to be compared further on behalf of their equals:
    the first of them, or all in the first document, which nothing marks yet.
    """
    heads = np.flatnonzero(first)
    sizes = np.diff(np.append(heads, len(first)))
    if not later_documents:
        columns["repeated"] = columns["repeated"] | np.repeat(sizes > 1, sizes)
        return first
    later = columns["doc_id"] > np.repeat(columns["doc_id"][heads], sizes)
    columns["repeated"] = columns["repeated"] | later
    return ~later


def send(parts: list[Parts], buckets: int, later_documents: bool) -> pa.RecordBatch:
    """One row for each bucket of parts. Of equal parts only the leading ones have to meet the others."""
    columns = dict(zip(COLUMNS, map(np.concatenate, zip(*parts, strict=True)), strict=False))
    columns["repeated"] = np.zeros(len(columns["key"]), bool)
    columns, _, first = classes(columns)
    leading = mark_repeated(columns, first, later_documents)
    bucket = (columns["key"] % np.uint64(buckets)).astype(np.int32)
    bucket[~leading] = buckets + TaskContext.get().partitionId() % buckets
    rows = []
    for b in np.unique(bucket):
        own = np.flatnonzero(bucket == b)
        kept = COLUMNS if b < buckets else ("doc_id", "place", "n", "repeated")
        # Sorted by document, places and ids compress well.
        own = own[np.lexsort((columns["place"][own], columns["doc_id"][own]))]
        rows.append((int(b), packed(**{k: pa.array(columns[k][own]) for k in kept})))
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "payload"])


def settle(table: pa.Table, buckets: int, later_documents: bool) -> pa.Table:
    """The parts of a bucket that are repeated, and those that stay open."""
    batches = [unpacked(x.as_py()) for x in table["payload"]]
    columns = {k: np.concatenate([x[k].to_numpy(zero_copy_only=False) for x in batches]) for k in batches[0].schema.names}
    still_open = np.zeros(len(columns["n"]), bool)
    if table["bucket"][0].as_py() < buckets:
        columns, new_key, first = classes(columns)
        leading = mark_repeated(columns, first, later_documents)
        heads = np.flatnonzero(new_key)
        still_open = leading & np.repeat(np.add.reduceat(first.astype(np.int64), heads) > 1, np.diff(np.append(heads, len(first))))
    told = columns["repeated"] | still_open
    kinds = {"doc_id": pa.int64(), "place": pa.int32(), "n": pa.int32(), "repeated": pa.bool_()}
    return pa.table({k: pa.array(columns[k][told], kind) for k, kind in kinds.items()} | {"open": pa.array(still_open[told])})


def repeated_parts(docs: DataFrame, parts_of: Callable[[pa.RecordBatch], Parts], later_documents: bool = False) -> DataFrame:
    """Which parts of ``docs`` are repeated (``repeated``) and which may partly be (``open``).

    ``parts_of`` gives the parts of a batch of documents, whose first columns are
    ``doc_id`` and ``text``. With ``later_documents`` only equal parts in documents
    with a smaller ``doc_id`` count as repetitions.
    """
    buckets = shuffle_partitions(docs.sparkSession)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for chunk in chunks(batch):
                parts.append(parts_of(chunk))
                size += len(parts[-1][0])
                if size >= SEND_AT:
                    yield send(parts, buckets, later_documents)
                    parts, size = [], 0
        if size:
            yield send(parts, buckets, later_documents)

    return docs.mapInArrow(dealt, DEALT).groupBy("bucket").applyInArrow(lambda table: settle(table, buckets, later_documents), SETTLED)


def with_parts(docs: DataFrame, parts: DataFrame, how: str = "left") -> DataFrame:
    """``docs`` with the places and numbers of windows of their ``parts``."""
    own = parts.groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("numbers"))
    return docs.join(own, "doc_id", how)


def covered(batch: pa.RecordBatch, starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Marks what the parts of each row cover, given where each row starts in all and the window size."""
    change = np.zeros(total + 1, np.int64)
    counts = batch["places"].fill_null([]).value_lengths().to_numpy()
    first = batch["places"].flatten().to_numpy() + np.repeat(starts, counts)
    np.add.at(change, first, 1)
    np.add.at(change, first + batch["numbers"].flatten().to_numpy() + (size - 1), -1)
    return np.cumsum(change[:-1]) > 0
