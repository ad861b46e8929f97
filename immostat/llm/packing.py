"""Packing documents into training sequences of several context sizes, without padding.

A document is routed to the shortest context size that holds it. Gaps behind it
are filled with shorter documents, the longest fitting one first, and the last
gap with the beginning of one that goes on elsewhere. Each task packs what it
reads, so no text is shuffled. Step groups are numbered afterwards and run on from
task to task.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostat.llm.bpe import SPLIT
from immostat.llm.tables import documents, id_and_text, saved

CONTEXTS = (256, 512, 1024, 2048)
LONGEST = CONTEXTS[-1]
END_OF_TEXT = 1
# Documents that wait for a fitting gap before the longest one is packed.
POOL = 512
# Tokens of a step group; all its sequences have the same context size.
STEP_TOKENS = 64 * LONGEST
# Sequences are numbered within their task, below these bits.
TASK_BITS = 40
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, context int, task long, place long"
)


def byte_of() -> dict[str, int]:
    """The printable characters that stand for bytes in the vocabulary files of byte-level BPE."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """The ids that the tokenizer file's own library gives without adding special tokens.

    Special tokens written out in a text count as such. Merges must be listed in
    the order of the ids they make, as byte-level vocabularies do.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    byte, special = byte_of(), {x["content"]: x["id"] for x in content["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    coder = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        ids = coder.encode(text, allowed_special="all") if any(x in text for x in special) else coder.encode_ordinary(text)
        return np.array([*ids, END_OF_TEXT], "<u4")

    return encode


class Piece(NamedTuple):
    length: int
    age: int
    start: int
    doc_id: int | None
    ids: np.ndarray


class Packer:
    """Packs documents as they come; ``rows`` collects a row for every piece."""

    def __init__(self, first_id: int):
        self.first_id, self.sequences, self.filled = first_id, 0, Counter()
        self.pool: list[Piece] = []  # by length
        self.added, self.waiting, self.rows = 0, 0, []

    def wait(self, piece: Piece) -> None:
        insort(self.pool, piece, key=lambda x: x[:3])

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % LONGEST
        for start in range(0, whole, LONGEST):
            self.sequence([Piece(LONGEST, self.added, start, doc_id, ids)], LONGEST)
        if whole < len(ids):
            self.wait(Piece(len(ids) - whole, self.added, whole, doc_id, ids))
            self.waiting += len(ids) - whole
        self.added += 1
        while len(self.pool) > POOL:
            self.pack()

    def finish(self) -> None:
        """Packs what is left; the end of a task goes into ever shorter sequences, each a power of two long."""
        while self.pool:
            self.pack()

    def pack(self) -> None:
        context = next(c for c in CONTEXTS if c >= self.pool[-1].length)
        if context > self.waiting:
            context = 1 << (self.waiting.bit_length() - 1)
        gap, pieces = context, []
        while gap:
            fitting = bisect_right(self.pool, gap, key=lambda x: x.length)
            piece = self.pool.pop(max(0, fitting - 1))
            if piece.length > gap:
                self.wait(piece._replace(length=piece.length - gap, start=piece.start + gap))
                piece = piece._replace(length=gap)
            pieces.append(piece)
            gap -= piece.length
        self.waiting -= context
        self.sequence(pieces, context)

    def sequence(self, pieces: list[Piece], context: int) -> None:
        place = self.filled[context]
        self.filled[context] += 1
        number, offset = self.first_id + self.sequences, 0
        for length, _, start, doc_id, ids in pieces:
            crc = zlib.crc32(ids[start : start + length].tobytes())
            self.rows.append((doc_id, start, length, crc, len(ids), number, offset, context, self.first_id >> TASK_BITS, place))
            offset += length
        self.sequences += 1

    def taken(self) -> pa.RecordBatch:
        names = [x.split()[0] for x in PIECES.split(", ")]
        kinds = [pa.int32() if x.endswith(" int") else pa.int64() for x in PIECES.split(", ")]
        columns = list(zip(*self.rows, strict=True)) or [()] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def with_step_groups(pieces: DataFrame) -> DataFrame:
    """Replaces ``task`` and ``place`` by ``step_group``, which counts on through all tasks for each context size."""
    counts = pieces.where("offset = 0").groupBy("context", "task").agg(F.count(F.lit(1)).alias("n"))
    # One row for each task and context size, so a window over all tasks stays small.
    earlier = Window.partitionBy("context").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("context", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_group = F.floor(F.lit(STEP_TOKENS) / F.col("context"))
    return (
        pieces.join(before, ["context", "task"])
        .withColumn("step_group", F.floor((F.col("before") + F.col("place")) / in_group))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step_group")
    )


def pack(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row for each piece of a document and its place in a sequence.

    A document's tokens are those of its text and an end mark; a null text has
    the mark alone. Sequences are full at their ``context`` of 256, 512, 1024 or
    2048 tokens; only the last ones of a task are shorter, and full too.
    ``step_group`` (counted per context) gathers sequences of one context size
    with equally many tokens in all; only the last group of a size has fewer. Texts of
    any length are packed whole; an empty table gives no rows. Rows that share a ``doc_id``, or lack one, are packed as
    documents of their own. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer_file), Packer(TaskContext.get().partitionId() << TASK_BITS)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                packer.add(doc_id, encode(text.as_py()))
            yield packer.taken()
        packer.finish()
        yield packer.taken()

    return with_step_groups(saved(id_and_text(docs).mapInArrow(packed, PIECES), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed for training."""
    return pack(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
