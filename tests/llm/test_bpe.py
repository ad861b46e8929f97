"""Byte-level BPE of a collection against encoding each text alone, on made-up texts."""

import os
import random

import tiktoken

from immostat.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_and_bytes_equal_each_text_alone(spark, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 2000)
    pick = random.Random(1)
    odd = [None, "", " ", "\n\n  x", "it's we'll 12345 ?!", "é 語\u3000\U0001f600\x00", "long " * 20_000, "same", "same"]
    texts = odd + ["".join(pick.choice("abc  '\n1é") for _ in range(pick.randrange(300))) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    alone = tiktoken.Encoding("alone", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    encoded = bpe.encode(docs, RANKS)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: alone.encode_ordinary(t or "") for i, t in enumerate(texts)}
    ranks = RANKS
    decoded = encoded.mapInArrow(lambda batches: bpe.decode(batches, ranks), "doc_id long, ids array<int>, decoded binary")
    assert {r.doc_id: bytes(r.decoded) for r in decoded.collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_rows_without_or_with_equal_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.ids)) for r in bpe.encode(docs, RANKS).collect()) == [(0, 2), (7, 1), (7, 2)]
    assert bpe.encode(docs.where("false"), RANKS).count() == 0
