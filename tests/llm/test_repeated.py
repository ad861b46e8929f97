"""Repeated words and bytes against brute force, on small made-up texts dealt over several tasks."""

import random
from collections import defaultdict

import pytest

from immostat.llm import occurrences
from immostat.llm.hashing import chunks
from immostat.llm.repeated_bytes import kept_bytes, repeated_strings
from immostat.llm.repeated_words import kept_words, repeated_passages, without_repeated_passages


def random_texts(seed: int, n: int = 60) -> list[tuple[int, str]]:
    pick = random.Random(seed)
    passages = [" ".join(pick.choices(["ab", "c", "dé", "a"], k=pick.randint(3, 40))) for _ in range(8)]
    texts = []
    for i in range(n):
        parts = [pick.choice(passages) if pick.random() < 0.6 else " ".join(pick.choices("xyzuvw", k=pick.randint(1, 12))) for _ in range(pick.randint(0, 6))]
        texts.append((i * 3, pick.choice([" ", "\n", " \t "]).join(parts)))
    return texts + [(1000, "a " * 90), (1001, "a " * 40), (1002, ""), (1003, texts[5][1])]


def cuts_by_brute_force(sequences: dict, size: int, earlier_only: bool) -> dict:
    where = defaultdict(list)
    for doc, x in sequences.items():
        for i in range(len(x) - size + 1):
            where[tuple(x[i : i + size])].append(doc)
    cut = {}
    for doc, x in sequences.items():
        gone = set()
        for i in range(len(x) - size + 1):
            found = where[tuple(x[i : i + size])]
            if min(found) < doc if earlier_only else len(found) > 1:
                gone.update(range(i, i + size))
        cut[doc] = [y for i, y in enumerate(x) if i not in gone]
    return cut


@pytest.mark.parametrize("size", [4, 9, 20])
def test_cuts_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(occurrences, "SEND_AT", 50)
    texts = random_texts(size)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    got = {}
    for batch in repeated_passages(docs, size).toArrow().to_batches():
        for chunk in chunks(batch):
            got |= {doc: words.split() for doc, _, _, words in kept_words(chunk, size)}
    assert got == cuts_by_brute_force({d: t.encode().split() for d, t in texts}, size, earlier_only=False)
    got = {}
    for batch in repeated_strings(docs, size * 3).toArrow().to_batches():
        for chunk in chunks(batch):
            got |= {doc: list(kept) for doc, *_, kept in kept_bytes(chunk, size * 3)}
    assert got == cuts_by_brute_force({d: t.encode() for d, t in texts}, size * 3, earlier_only=True)


def test_texts_keep_their_other_columns_and_white_space(spark):
    passage = " ".join(f"w{i}" for i in range(6))
    rows = [(1, f"one\n\n{passage} two", "x", 5), (2, f"{passage}", "y", None), (3, None, None, 1), (None, passage, "z", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string, n_chars long")
    got = {r.doc_id: tuple(r) for r in without_repeated_passages(docs, 6).collect()}
    assert got == {1: (1, "one\n\ntwo", "x", 8), 2: (2, "", "y", 0), 3: (3, None, None, None), None: (None, passage, "z", len(passage))}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(docs).count() == 0
    assert repeated_strings(docs).count() == 0
