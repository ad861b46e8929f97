"""Packed sequences hold every token once, without gaps, on made-up texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from immostat.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_lies_in_one_place(spark):
    pick = random.Random(1)
    texts = [None, "", "same", "same", "word " * 9000, "é 語 \U0001f600", "x" * 5000]
    texts += [" ".join(f"w{pick.randrange(999)}" for _ in range(pick.randrange(1, 700))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, task string, place int").repartition(5)
    rows = packing.pack(docs, TOKENIZER).collect()
    own, sequences, groups = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in rows:
        own[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        groups[r.context, r.step_group].add(r.sequence_id)
    library = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(own[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(x.length for x in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) == pieces[0].context
    for context in {c for c, _ in groups}:
        numbers = sorted(g for c, g in groups if c == context)
        assert numbers == list(range(len(numbers)))
        assert all(len(groups[context, g]) == packing.STEP_TOKENS // context for g in numbers[:-1])


def test_rows_without_or_with_equal_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in packing.pack(docs, TOKENIZER).where("start = 0").collect()) == [(0, 3), (7, 3), (7, 3)]
    assert packing.pack(docs.where("false"), TOKENIZER).count() == 0
