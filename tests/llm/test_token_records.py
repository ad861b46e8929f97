"""Record files: framing, checksums, order and damage, on made-up texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from immostat.llm import token_records as records
from immostat.llm.checksums import crc32c

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def crc_by_bits(data: bytes) -> int:
    value = 0xFFFFFFFF
    for byte in data:
        value ^= byte
        for _ in range(8):
            value = value >> 1 ^ (0x82F63B78 if value & 1 else 0)
    return value ^ 0xFFFFFFFF


def test_checksums_equal_the_plain_algorithm():
    pick = np.random.default_rng(1)
    sizes = np.array([1, 2, 3, 63, 64, 65, 200, 5000, 1])
    words = pick.integers(0, 2**32, sizes.sum(), dtype=np.uint64).astype(np.uint32)
    parts = np.split(words, np.cumsum(sizes)[:-1])
    assert crc32c(words, sizes).tolist() == [crc_by_bits(p.astype("<u4").tobytes()) for p in parts]
    assert crc32c(np.zeros(8, np.uint32), np.array([8])).tolist() == [0x8A9136AA]  # published for 32 zero bytes


# Made up, with everything that might part words in another way than the library does.
TEXTS = [
    "It's DON'T we'LL \"'s ...'t x'S", "  two\n\n\tlines 1234 5,6 ", "", None, "<|endoftext|> a<|startoftext|>b", "été été İstanbul ΟΔΟΣ",
    "a b c \x1cd", "你好 \U0001f600\U0001f600! ½²", "word " * 40_000, "x" * 3000, "It's",
]


def expected(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("records"))
    rows = [(None if i == 4 else 3 * i - 9, t, "x", 7) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, file string, start int").repartition(3)
    return path, records.write_records(docs, TOKENIZER, path), {r[0]: ids for r, ids in zip(rows, expected(TEXTS), strict=True)}


def test_files_give_back_what_the_library_encodes(made):
    path, index, ids = made
    found = records.read_records(index, path).collect()
    assert {r.doc_id: r.ids for r in found} == ids and len(found) == len(ids)
    before = 0
    for doc_id in sorted(ids, key=lambda x: (x is not None, x)):
        assert next(r.start for r in found if r.doc_id == doc_id) == before
        before += len(ids[doc_id])


def test_records_can_be_read_in_any_order(made):
    path, index, ids = made
    order = index.where("doc_id is not null").orderBy(F.col("doc_id").desc()).coalesce(1)
    assert [(r.doc_id, r.ids) for r in records.read_records(order, path).collect()] == sorted(((k, v) for k, v in ids.items() if k is not None), reverse=True)


def test_a_record_is_framed_by_lengths_and_masked_checksums(made):
    path, index, ids = made
    row = index.where("doc_id = -9").first()
    with open(f"{path}/{row.file}", "rb") as file:
        file.seek(row.offset)
        data = file.read(row.length)
    mask = lambda x: ((crc_by_bits(x) >> 15 | crc_by_bits(x) << 17) + 0xA282EAD8 & 0xFFFFFFFF).to_bytes(4, "little")
    numbers = [(len(ids[-9]), 4), (2, 4), *((i, 2) for i in ids[-9]), *([(0, 2)] * (len(ids[-9]) % 2))]
    body = (-9).to_bytes(8, "little", signed=True) + b"".join(i.to_bytes(n, "little") for i, n in numbers)
    length = len(body).to_bytes(8, "little")
    assert data == length + mask(length) + body + mask(body)


def test_damage_is_noticed(made, tmp_path):
    path, index, _ = made
    row = index.where("doc_id = -9").first()
    with open(f"{path}/{row.file}", "rb") as file:
        data = bytearray(file.read())
    for place in (row.offset, row.offset + 9, row.offset + 21, row.offset + row.length - 1):
        broken = bytearray(data)
        broken[place] ^= 1
        (tmp_path / row.file).write_bytes(broken)
        with pytest.raises(Exception, match="damaged record"):
            records.read_records(index.where("doc_id = -9"), str(tmp_path)).collect()


def test_empty_table_and_repeated_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a")], "doc_id long, text string")
    index = records.write_records(docs, TOKENIZER, str(tmp_path / "a"))
    a, b = expected(["a", "b"])
    assert [(r.start, r.ids) for r in records.read_records(index, str(tmp_path / "a")).orderBy("start").collect()] == [(0, a), (2, a), (4, b)]
    index = records.write_records(docs.where("false"), TOKENIZER, str(tmp_path / "b"))
    assert records.read_records(index, str(tmp_path / "b")).count() == 0
