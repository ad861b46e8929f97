"""Lines that a source repeats everywhere, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from immostat.llm import quality

SCHEMA = "doc_id long, text string, source string"


def words(pick: random.Random, n: int) -> str:
    return " ".join(f"w{chr(97 + pick.randrange(26))}{chr(97 + pick.randrange(26))}{chr(97 + pick.randrange(26))}" for _ in range(n))


def kept(spark, rows: list[tuple]) -> dict:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return {r.doc_id: r.kept for r in quality.quality_verdicts(docs).collect()}


def test_documents_with_one_longest_line_count_one_by_one(spark):
    pick = random.Random(1)
    notice = words(pick, 25)
    rows = [(i, f"{notice}\n{words(pick, 12)}", "a") for i in range(200)]
    assert not any(kept(spark, rows).values())


def test_near_copies_count_once(spark):
    pick = random.Random(2)
    lines = [words(pick, 8).split() for _ in range(6)]
    rows = []
    for i in range(300):
        edited = [list(x) for x in lines]
        edited[pick.randrange(6)][pick.randrange(8)] = words(pick, 1)
        rows.append((i, "\n".join(map(" ".join, edited)), "a"))
    assert all(kept(spark, rows).values())


def test_long_notices_are_removed(spark):
    pick = random.Random(3)
    notice = words(pick, 60)
    own = [words(pick, 80) for _ in range(100)]
    docs = spark.createDataFrame([(i, f"{notice}\n{x}", "a") for i, x in enumerate(own)], SCHEMA)
    assert {r.doc_id: r.text for r in quality.without_furniture(docs).collect()} == dict(enumerate(own))


def test_large_sources_allow_more_documents_a_line(spark):
    pick = random.Random(4)
    heading = words(pick, 30)
    rows = [(i, f"{heading}\n{words(pick, 25)}" if i < 30 else words(pick, 25), "a") for i in range(2000)]
    assert all(kept(spark, rows).values())
    assert not any(kept(spark, rows[:300])[i] for i in range(30))


def test_rows_without_an_id_or_with_a_shared_one_are_judged_alone(spark):
    pick = random.Random(5)
    good = [words(pick, 30) for _ in range(4)]
    rows = [(None, good[0], "a"), (None, good[1], None), (None, "too short", "a"), (7, good[2], "a"), (7, "short too", "a"), (7, good[3], "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.text for r in quality.without_furniture(docs).collect()) == sorted(good)


@pytest.mark.parametrize(("own", "stays"), [(5, False), (15, False), (100, True)])
def test_pages_with_little_beside_a_notice_are_rejected(spark, own, stays):
    pick = random.Random(own)
    notice = words(pick, 60)
    rows = [(i, f"{notice}\n{words(pick, own)}", "a") for i in range(1000)]
    assert set(kept(spark, rows).values()) == {stays}


def test_a_notice_at_both_ends_of_a_page_counts_too(spark):
    pick = random.Random(6)
    notice = words(pick, 30)
    rows = [(i, f"{notice}\n{words(pick, 12)}\n{notice}", None) for i in range(100)]
    assert not any(kept(spark, rows).values())


def test_rows_keep_columns_of_any_name(spark):
    pick = random.Random(7)
    text = words(pick, 40)
    rows = [(1, text, "a", 5, "x"), (None, text, None, 6, None), (3, None, "a", 7, "y"), (4, "", "a", 8, "z")]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, _row int, _furniture string")
    assert sorted(quality.without_furniture(docs).collect(), key=str) == sorted(rows[:2], key=str)
    assert quality.without_furniture(docs.where("false")).count() == 0


def statistics_by_brute_force(text: str | None) -> tuple:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_statistics_equal_brute_force(spark):
    pick = random.Random(8)
    texts = [None, "", " \n\t\n", "one", "a b c d e f g h " * 3, "a " * 3000, "x\n\nx\n x\nx", "é# 語$ |<>|\u00a0&", words(pick, 20_000)]
    texts += [" ".join(pick.choice("ab") for _ in range(pick.randrange(40))) for _ in range(30)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[4]])], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.text_statistics(docs).collect()}
    assert found == dict(enumerate(map(statistics_by_brute_force, [*texts, texts[4]])))
