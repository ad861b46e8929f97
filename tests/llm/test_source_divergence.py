"""Vocabulary differences against SQL on the given tables and against plain sums on made-up texts."""

import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from immostat.llm import source_divergence as differ


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_differences_equal_sql(spark, data_dir, monkeypatch, tables):
    monkeypatch.setattr(differ, "BLOCK_COUNTS", 1 << 12)  # several blocks
    folder = os.path.join(data_dir, tables)
    with duckdb.connect() as con:
        path = os.path.join(folder, "documents.parquet")
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}{'/*' if os.path.isdir(path) else ''}')")
        expected = con.execute(differ.DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, differ.source_differences(spark, folder).collect())) == sorted(expected)


def by_hand(rows: list[tuple]) -> set[tuple]:
    texts, groups, out = defaultdict(list), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        texts[lang or ""].append(terms)
        groups[lang or "", source or ""].update(terms)
    for lang, found in texts.items():
        kept = {t for t, n in Counter(t for terms in found for t in set(terms)).items() if n >= 10}
        counts = {s: {t: c[t] for t in kept} for (x, s), c in groups.items() if x == lang}
        counts[None] = {t: sum(c[t] for c in counts.values()) for t in kept}
        p = {s: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for t, n in c.items()} for s, c in counts.items()}
        f = lambda a, b, t: (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])
        for s in counts.keys() - {None}:
            pairs = [(-sum(f(s, o, t) for t in kept), o) for o in counts.keys() - {None, s}]
            terms = [(-f(s, None, t), t) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10])):
                out |= {(lang, s, part, item, -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def test_differences_equal_plain_sums(spark):
    pick = random.Random(3)
    words = ["été", "Zoé", "你好", "x", "AbC", "it's", "éa", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(pick.choice(["fr", None]), pick.choice(["a", "b", "c", None]), " ".join(pick.choices(words, k=pick.randint(0, 30)))) for _ in range(150)]
    rows += [("fr", "silent", None), ("fr", "silent", "12 - 3"), ("de", "alone", "ein Wort"), ("de", "other", ""), ("it", "single", "uno"), *[("fr", "loud", "x " * 5000)] * 3]
    docs = spark.createDataFrame([(*r, 1, "y") for r in rows], "lang string, source string, text string, n int, term string").repartition(4)
    got = list(map(tuple, differ.divergence(docs).collect()))
    assert set(got) == by_hand(rows) and len(got) == len(set(got))


def test_equal_counts_share_nodes():
    _, children, roots = differ.trees(np.array([[5, 1, 0, 0, 0, 0, 0, 0], [5, 1, 0, 0, 0, 0, 0, 0], [1, 5, 5, 1, 0, 0, 0, 0]]))
    assert roots[0] == roots[1] != roots[2] and [len(x) for x in children] == [3, 3, 2]


def test_shares_are_exact_beyond_64_bits():
    n, total = 3 * 10**14 + 7, 7 * 10**14 + 9
    assert differ.share(np.array([n]), np.array([total])).tolist() == [1 + 10**9 * (n + 2) // total]


def test_empty_table(spark):
    assert differ.divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
