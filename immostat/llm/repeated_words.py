"""Removes long passages of words that occur more than once in a collection.

Passages are found by recompression: rounds of naming runs and pairs of words give
equal passages equal symbols inside. Symbols that documents share lead to the
windows to compare, and what is removed is settled by comparing whole windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.hashing import BYTE_VALUES, Hashes, chunks, text_bytes, word_places
from immostat.llm.occurrences import Parts, covered, repeated_parts, with_parts
from immostat.llm.recompression import window_anchors
from immostat.llm.tables import documents, id_and_text, saved

WINDOW = 35


def words_in(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of a batch, and where each text's words start and the last one's end."""
    data, offsets = text_bytes(batch["text"])
    starts, ends, texts = word_places(data, offsets)
    return Hashes(BYTE_VALUES[data]).of(starts, ends), texts


def anchored(names: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and key of each group of neighbouring windows with one anchor."""
    starts, keys, anchors = window_anchors(names, texts, size)
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1))[: len(starts)]
    heads = np.flatnonzero(new)
    return starts[heads], np.diff(np.append(heads, len(starts))), keys[heads]


def within(texts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The text in which each place lies."""
    return np.searchsorted(texts, places, side="right") - 1


def anchored_parts(size: int):
    def parts_of(batch: pa.RecordBatch) -> Parts:
        names, texts = words_in(batch)
        starts, counts, keys = anchored(names, texts, size)
        text = within(texts, starts)
        extents = Hashes(names).of(starts, starts + counts + (size - 1))
        return batch["doc_id"].to_numpy()[text], starts - texts[text], counts, keys, extents

    return parts_of


def window_parts(size: int):
    """The single windows of the parts that ``places`` and ``numbers`` name."""

    def parts_of(batch: pa.RecordBatch) -> Parts:
        names, texts = words_in(batch)
        counts = batch["numbers"].flatten().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(batch.num_rows), batch["places"].value_lengths().to_numpy())
        ends = np.cumsum(counts)
        first = batch["places"].flatten().to_numpy() + texts[row]
        starts = np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        text = np.repeat(row, counts)
        keys = Hashes(names).of(starts, starts + size)
        return batch["doc_id"].to_numpy()[text], starts - texts[text], np.ones(len(starts), np.int64), keys, keys

    return parts_of


def repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` (``doc_id`` and ``text``) with the windows of ``size`` words that also start elsewhere.

    ``places`` has the first word of each group of neighbouring windows, ``numbers``
    how many there are. Windows never reach across documents; a second occurrence in the
    same document counts. Rows without a ``doc_id`` are neither compared nor marked.
    """
    known = docs.where("doc_id is not null")
    parts = saved(repeated_parts(known, anchored_parts(size)), "passages")
    closer = repeated_parts(with_parts(known, parts.where("open"), "inner"), window_parts(size))
    return with_parts(docs, parts.where("repeated").unionByName(closer.where("repeated")))


def kept_words(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int | None, int, int, bytes]]:
    """Per document its id, its words, how many of them are removed, and the others joined by blanks."""
    data, offsets = text_bytes(batch["text"])
    starts, ends, texts = word_places(data, offsets)
    gone = covered(batch, texts[:-1], size, len(starts))
    raw, removed = data.tobytes(), np.append(0, np.cumsum(gone))
    for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
        a, b = texts[i], texts[i + 1]
        kept = np.flatnonzero(~gone[a:b]) + a
        words = b" ".join([raw[s:e] for s, e in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True)])
        yield doc_id, int(b - a), int(removed[b] - removed[a]), words


def cut_texts(batch: pa.RecordBatch, size: int) -> pa.Array:
    """The texts without the words in repeated passages and the white space after each of these."""
    data, offsets = text_bytes(batch["text"])
    starts, _, texts = word_places(data, offsets)
    gone = covered(batch, texts[:-1], size, len(starts))
    doc = within(texts, np.arange(len(starts)))
    # A word reaches to the next one, or to the end of its text.
    reach = np.append(starts[1:], len(data))[: len(starts)]
    last = np.append(doc[1:] != doc[:-1], True)[: len(starts)]
    reach[last] = offsets[doc[last] + 1]
    change = np.zeros(len(data) + 1, np.int8)
    np.add.at(change, starts[gone], 1)
    np.add.at(change, reach[gone], -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    ends = np.append(0, np.cumsum(kept))[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[kept].tobytes()))


def without_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with all their columns, their texts without any passage that :func:`repeated_passages` finds.

    Every copy of a passage goes. A document may end up empty; null texts stay
    null. ``n_chars``, where there is such a column, is brought in line with the text.
    """
    whole = id_and_text(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), "row")
    found = repeated_passages(whole, size)
    schema = found.select("text", "row").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                yield pa.RecordBatch.from_arrays([cut_texts(chunk, size), chunk["row"]], ["text", "row"])

    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    made = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.mapInArrow(cut, schema).select(*[made.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the others."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                rows = [(i, n, gone, hashlib.sha256(words).hexdigest()) for i, n, gone, words in kept_words(chunk, WINDOW)]
                kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string()}
                yield pa.RecordBatch.from_pydict({k: pa.array([r[j] for r in rows], kind) for j, (k, kind) in enumerate(kinds.items())})

    found = repeated_passages(id_and_text(documents(spark, folder)))
    return found.mapInArrow(digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")
