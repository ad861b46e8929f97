"""Near duplicates against comparing every pair, on small made-up texts."""

import random

import pytest

import corpus_pipeline
from immostat.llm import near_duplicates as near


def windows(text: str) -> list[tuple]:
    words = text.split()
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def in_order(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def classes_by_brute_force(texts: dict[int, str]) -> dict[int, int]:
    found = {i: i for i in texts}
    parts = {i: windows(t or "") for i, t in texts.items()}
    for a in texts:
        for b in texts:
            if a < b and min(len(parts[a]), len(parts[b])) >= 0.8 * max(len(parts[a]), len(parts[b])):
                n = in_order(parts[a], parts[b])
                if not parts[a] or n >= 0.8 * (len(parts[a]) + len(parts[b]) - n):
                    old, new = max(found[a], found[b]), min(found[a], found[b])
                    found = {i: new if c == old else c for i, c in found.items()}
    return found


def made_up_texts() -> dict[int, str | None]:
    pick = random.Random(5)
    word = lambda: f"w{pick.randint(0, 5000)}"
    passage = [word() for _ in range(60)]
    texts = [passage + [word() for _ in range(30)] for _ in range(20)]
    for base in texts[:5] + [[word() for _ in range(80)] for _ in range(4)]:
        for _ in range(4):
            edited = list(base)
            edited[pick.randrange(len(base))] = word()
            texts.append(edited)
    joined = [" ".join(t) for t in texts]
    return dict(enumerate([*joined, joined[3], "one two", "one  two", "", None, "a " * 300]))


@pytest.mark.parametrize("crowd", [2, 50])
def test_classes_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(near, "CROWD", crowd)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()} == classes_by_brute_force(texts)


def test_crowded_sketches_lose_no_link(spark, monkeypatch):
    """Without any round of leaders, and with every sketch taken for a crowded one."""
    monkeypatch.setattr(near, "ROUNDS", 0)
    monkeypatch.setattr(near, "CROWD", 0)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()} == classes_by_brute_force(texts)


def test_edited_copies_of_one_text_do_not_meet_in_all_pairs(spark, monkeypatch):
    """Copies with three edits are near the text they come from, but hardly ever near each other."""
    monkeypatch.setattr(near, "ROUNDS", 0)
    monkeypatch.setattr(near, "CROWD", 0)
    compared, verified = [], near.verified

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(near, "verified", counted)
    pick = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    texts = [base]
    for n in range(120):
        edited = list(base)
        for place in pick.sample(range(5, 145, 10), 3):
            edited[place] = f"new{n}-{place}"
        texts.append(edited)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in near.near_duplicates(docs).collect()} == {0}
    assert sum(compared) < 5 * len(texts)


def test_one_of_each_class_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, text, 1), (2, f"{text} end", 2), (2, f"{text} end", 2), (5, "other words", 3), (None, text, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, windows int")
    assert sorted(near.without_near_duplicates(docs).collect(), key=str) == sorted([(2, f"{text} end", 2), (5, "other words", 3), (None, text, 4)], key=str)


def test_pipeline_keeps_one_text_of_each_class_in_crowds(spark, monkeypatch):
    monkeypatch.setattr(near, "ROUNDS", 0)
    monkeypatch.setattr(near, "CROWD", 0)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes_by_brute_force(texts).values()))


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
