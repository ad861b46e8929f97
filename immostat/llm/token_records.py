"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record frames one document: the length of its data in bytes (64 bits), the masked
CRC-32C of that length, the data, and the masked CRC-32C of the data. This is the
framing of TFRecord files. The data are the document's id (64 bits), the number of its
tokens and the bytes that each of them takes (32 bits each), and the token ids, padded to
a multiple of 32 bits. Ids take two bytes where the vocabulary allows. All numbers are little-endian.

The index is a table of its own. It names only files whose tasks ended well, so a
retried task or a lost executor leaves nothing behind that a reader would find.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from immostat.llm.checksums import crc32c, masked
from immostat.llm.hashing import chunks
from immostat.llm.packing import byte_of
from immostat.llm.tables import documents, id_and_text, shuffle_partitions
from immostat.llm.warc import filesystem
from immostat.session import scratch_dir

END_OF_TEXT = 1
# How BPE vocabularies with word ends split a text in lower case.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
# A missing document id, as a number.
NO_ID = -(2**63)
HEAD, FRAME = 7, 8  # 32-bit words before a record's tokens, and around them in all
READ_BYTES = 8 << 20
INDEX = "doc_id long, file string, offset long, length long, n_tokens long, start long"
SEQUENCES = "doc_id long, start long, ids array<long>"


def encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """The ids that the tokenizer file's own library gives a text, without adding special tokens, and the end mark.

    Plain texts take a faster way to the same ids: their words, each closed by a blank
    that stands for the vocabulary's word end, go through a byte-level encoder. A text with
    special tokens, or with letters that change each other, goes through the library. Merges must
    be listed in the order of the ids they make.
    """
    tokenizer, split, byte = Tokenizer.from_file(tokenizer_file), regex.compile(SPLIT), byte_of()
    special = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
    words = {t: i for t, i in tokenizer.get_vocab().items() if t not in special}
    ranks = {bytes(byte[c] for c in t.removesuffix(WORD_END)) + b" " * t.endswith(WORD_END): i for t, i in words.items()}
    coder = tiktoken.Encoding("records", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if any(x in text for x in [*special, "\u0130", "\u03a3"]) or not unicodedata.is_normalized("NFC", text):
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = coder.encode_ordinary(" ".join([*split.findall(text.lower()), ""]))
        return np.array([*ids, END_OF_TEXT], np.uint32)

    return encode


def id_bytes(tokenizer_file: str) -> int:
    """How many bytes each id of a vocabulary takes."""
    return 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else 4


def framed(doc_ids: np.ndarray, sequences: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Records as 32-bit words, one after the other, and how many words each one has."""
    tokens = np.array([len(x) for x in sequences], np.int64)
    sizes = -(-tokens * width // 4)
    ids = np.zeros(int(sizes.sum()) * 4 // width, f"<u{width}")
    ids[places((np.cumsum(sizes) - sizes) * 4 // width, tokens)] = np.concatenate(sequences)
    starts = np.cumsum(sizes + FRAME) - sizes - FRAME
    out = np.empty(int((sizes + FRAME).sum()), np.uint32)
    lengths = (4 * (sizes + HEAD - 3)).astype("<u8").view(np.uint32)
    numbers = doc_ids.astype("<i8").view(np.uint32)
    head = [lengths[::2], lengths[1::2], masked(crc32c(lengths, np.full(len(tokens), 2))), numbers[::2], numbers[1::2], tokens, width]
    for place, value in enumerate(head):
        out[starts + place] = value
    out[places(starts + HEAD, sizes)] = ids.view(np.uint32)
    out[starts + HEAD + sizes] = masked(crc32c(out[places(starts + 3, sizes + HEAD - 3)], sizes + HEAD - 3))
    return out, sizes + FRAME


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of runs that start at ``starts`` and are ``sizes`` long."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def write_records(docs: DataFrame, tokenizer_file: str, path: str) -> DataFrame:
    """Encodes ``docs``, writes them to record files in ``path`` by ascending ``doc_id``, and returns the index.

    The index has a row for each document: ``file``, ``offset`` and ``length`` of its record in bytes, ``n_tokens``
    with the end mark, and ``start``, the tokens of all documents before it. It is
    kept as Parquet in ``<path>/index``. A null text has the end mark alone. Documents without
    an id come first, those with the same id by text. An empty table gives an empty
    index. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    ordered = id_and_text(docs).repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")

    width = id_bytes(tokenizer_file)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file, offset, start = encoder(tokenizer_file), f"{uuid.uuid4().hex}.records", 0, 0
        store, root = filesystem(path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{file}", compression=None) as out:
            for chunk in (c for batch in batches for c in chunks(batch)):
                sequences = [encode(text) for text in chunk["text"].to_pylist()]
                words, sizes = framed(chunk["doc_id"].fill_null(NO_ID).to_numpy(), sequences, width)
                out.write(words.astype("<u4").tobytes())
                lengths, tokens = 4 * sizes, np.array([len(x) for x in sequences], np.int64)
                numbers = [offset + np.cumsum(lengths) - lengths, lengths, tokens, start + np.cumsum(tokens) - tokens]
                yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array([file] * len(tokens)), *map(pa.array, numbers)], [c.split()[0] for c in INDEX.split(", ")])
                offset, start = offset + int(lengths.sum()), start + int(tokens.sum())

    table = f"{path}/index"
    ordered.mapInArrow(written, INDEX).withColumn("part", F.spark_partition_id()).write.parquet(table)
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of the record files in ``path``, with ``start`` counted over all files."""
    index = spark.read.schema(f"{INDEX}, part int").parquet(f"{path}/index")
    # One row for each file, that is for each task that wrote.
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = np.cumsum([0] + [x["n"] for x in totals]).tolist()
    files = spark.createDataFrame([(x["part"], n) for x, n in zip(totals, before, strict=False)], "part int, before long")
    return index.join(F.broadcast(files), "part").select("doc_id", "file", "offset", "length", "n_tokens", (F.col("start") + F.col("before")).alias("start"))


def checked(words: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, file: str) -> tuple[np.ndarray, np.ndarray]:
    """Document ids and tokens of adjacent records of ``sizes`` words, after their lengths and checksums have been compared."""
    starts = np.cumsum(sizes) - sizes
    if len(words) == int(sizes.sum()):
        lengths, data = words[places(starts, np.full(len(sizes), 2))], words[places(starts + 3, sizes - 4)]
        good = (lengths.view("<u8") == 4 * (sizes - 4).astype(np.uint64)) & (masked(crc32c(lengths, np.full(len(sizes), 2))) == words[starts + 2])
        good &= (masked(crc32c(data, sizes - 4)) == words[starts + sizes - 1]) & (words[starts + 5] == tokens)
        if good.all():
            width = int(words[6])
            ids = words[places(starts + HEAD, sizes - FRAME)].view(f"<u{width}")
            return words[places(starts + 3, np.full(len(sizes), 2))].view("<i8"), ids[places((np.cumsum(sizes - FRAME) - sizes + FRAME) * 4 // width, tokens)]
    raise ValueError(f"damaged record in {file}")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of the documents that ``index`` names, in its order.

    Any rows of the index will do: a sample, one task's share, or all in random
    order (``index.orderBy(F.rand(seed))``). Records that lie next to each other are read
    together. A record that doesn't match its checksums ends the job with an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(path)
        for batch in batches:
            files, (offsets, lengths, tokens) = batch["file"].to_pylist(), (batch[c].to_numpy() for c in ("offset", "length", "n_tokens"))
            a = 0
            while a < len(files):
                b = a + 1
                while b < len(files) and files[b] == files[a] and offsets[b] == offsets[b - 1] + lengths[b - 1] and offsets[b] - offsets[a] < READ_BYTES:
                    b += 1
                with store.open_input_file(f"{root}/{files[a]}") as file:
                    data = file.read_at(int(lengths[a:b].sum()), int(offsets[a]))
                doc_ids, ids = checked(np.frombuffer(data, "<u4", len(data) // 4), lengths[a:b] // 4, tokens[a:b], files[a])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(tokens[a:b])).astype(np.int32)), pa.array(ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, mask=doc_ids == NO_ID), batch["start"][a:b], lists], ["doc_id", "start", "ids"])
                a = b

    return index.mapInArrow(read, SEQUENCES)


def recorded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to record files in shared storage and returns what the files hold: places, sizes and checksums of the ids."""
    path = scratch_dir(spark, "records")
    index = write_records(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crcs = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in batch["ids"]]
            sizes = batch["ids"].value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], sizes, pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_records(index, path).mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
