"""Byte-level BPE over a whole collection: every distinct word is encoded once.

Texts are split into words, and each block of texts keeps its words as positions
in a list of distinct ones. Those lists are dealt out by word, so that all blocks'
copies of a word meet, are encoded together and return to their blocks as ids.
The blocks then put the ids in order. Common words cost one entry a block however
often they occur.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.llm.payloads import packed, packed_numbers, unpacked, unpacked_numbers
from immostat.llm.tables import id_and_text, saved_by, shuffle_partitions

# How byte-level BPE vocabularies of this kind split a text before encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 12_000_000
MAX_BUCKETS = 1024
PARTS = "block long, bucket int, payload binary, numbers binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def parts_batch(rows: list[tuple[int, int, bytes, bytes]]) -> pa.RecordBatch:
    kinds = {"block": pa.int64(), "bucket": pa.int32(), "payload": pa.binary(), "numbers": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


def split_blocks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each block of texts a row per bucket with distinct words, and one (bucket -1) with the texts' words by number.

    Words are numbered by falling frequency, which keeps most numbers small. Each
    word's bucket is listed in the same order, so a word's place in its bucket
    follows from the words before it.
    """
    split, task, made = regex.compile(SPLIT), TaskContext.get().partitionId(), 0
    ids, counts, words, chars = [], [], [], 0

    def block() -> pa.RecordBatch:
        coded = pa.concat_arrays(words).dictionary_encode()
        numbers, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        common = np.argsort(-np.bincount(numbers, minlength=len(distinct)), kind="stable")
        rank = np.empty(len(distinct), np.int64)
        rank[common] = np.arange(len(distinct))
        distinct = [distinct[i].encode() for i in common]
        bucket = np.fromiter((zlib.crc32(w) % buckets for w in distinct), np.int64, len(distinct))
        number = (task << 32) + made
        rows = [(number, -1, packed(doc_id=pa.array(ids, pa.int64())), packed_numbers(np.array(counts), rank[numbers], bucket))]
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(ends)):
            own = [distinct[i] for i in order[ends[b] : ends[b + 1]]]
            rows.append((number, int(b), packed(words=pa.array([b"".join(own)], pa.binary())), packed_numbers(np.array(list(map(len, own))))))
        return parts_batch(rows)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            text = text.as_py()
            found = split.findall(text)
            ids.append(doc_id)
            counts.append(len(found))
            words.append(pa.array(found, pa.string()))
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield block()
                made += 1
                ids, counts, words, chars = [], [], [], 0
    if ids:
        yield block()


def encode_words(table: pa.Table, ranks_file: str) -> pa.Table:
    """Encodes each distinct word of a bucket once and answers every block that holds it."""
    coder = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(ranks_file), special_tokens={})
    known: dict[bytes, list[int]] = {}
    rows = []
    for row in table.to_batches(1):
        words = unpacked(row["payload"][0].as_py())["words"][0].as_py()
        found, at = [], 0
        for length in unpacked_numbers(row["numbers"][0].as_py())[0].tolist():
            word = words[at : at + length]
            at += length
            if (ids := known.get(word)) is None:
                ids = known[word] = coder.encode_ordinary(word.decode())
            found.append(ids)
        numbers = packed_numbers(np.array(list(map(len, found))), np.array([i for ids in found for i in ids]))
        rows.append((row["block"][0].as_py(), row["bucket"][0].as_py(), None, numbers))
    return pa.Table.from_batches([parts_batch(rows)])


def join_ids(texts: pa.Table, coded: pa.Table) -> pa.Table:
    """The texts of one block as ids: what its words became, in the order in which the texts have them."""
    doc_ids = unpacked(texts["payload"][0].as_py())["doc_id"]
    counts, numbers, bucket = unpacked_numbers(texts["numbers"][0].as_py())
    parts = {b: unpacked_numbers(x.as_py()) for b, x in zip(coded["bucket"].to_pylist(), coded["numbers"], strict=True)}
    order = np.argsort(bucket, kind="stable")
    lengths, flat = ([np.zeros(0, np.int64)] + [parts[b][i] for b in sorted(parts)] for i in (0, 1))
    in_order, flat = np.concatenate(lengths), np.concatenate(flat).astype(np.int32)
    lengths, starts = np.empty_like(in_order), np.empty_like(in_order)
    lengths[order], starts[order] = in_order, np.cumsum(in_order) - in_order
    ids, text_ends = [np.zeros(0, np.int32)], np.cumsum(counts)
    for a, b in zip(text_ends - counts, text_ends, strict=True):
        n = lengths[numbers[a:b]]
        ends = np.cumsum(n)
        ids.append(flat[np.repeat(starts[numbers[a:b]] - ends + n, n) + np.arange(ends[-1] if b > a else 0)])
    offsets = np.cumsum([len(x) for x in ids]).astype(np.int32)
    return pa.table({"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))})


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, as encoding each text by itself would give them.

    ``ranks_file`` must be readable under the same path on all machines. Null and
    empty texts have no ids. Rows with the same ``doc_id`` are encoded one by one;
    a null ``doc_id`` stays null; columns other than ``doc_id`` and ``text`` are ignored.
    """
    buckets = min(MAX_BUCKETS, shuffle_partitions(docs.sparkSession))
    parts = id_and_text(docs).mapInArrow(lambda batches: split_blocks(batches, buckets), PARTS)
    parts = saved_by(parts, "block", buckets, "word_blocks")
    coded = parts.where("bucket >= 0").groupBy("bucket").applyInArrow(lambda table: encode_words(table, ranks_file), PARTS)
    texts = parts.where("bucket < 0").groupBy("block")
    return texts.cogroup(coded.groupBy("block")).applyInArrow(join_ids, "doc_id long, ids array<int>")


def decode(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to batches with ``doc_id`` and ``ids``.

    The token table has one entry for each token of the vocabulary, so every task holds all of it.
    """
    ranks = read_ranks(ranks_file)
    token = np.empty(max(ranks.values()) + 1, object)
    token[list(ranks.values())] = list(ranks)
    for batch in batches:
        decoded = [b"".join(token[ids.values.to_numpy()].tolist()) for ids in batch["ids"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])
