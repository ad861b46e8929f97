"""Outcomes of filter orders against SQL on the given tables and against running the filters on made-up texts."""

import os
from itertools import permutations

import duckdb
import pytest

from immostat.llm import filter_audit as audit

COLUMNS = "part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_outcomes_equal_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    with duckdb.connect() as con:
        for table in ("documents", "labels"):
            path = os.path.join(folder, f"{table}.parquet")
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}{'/*' if os.path.isdir(path) else ''}')")
        expected = con.execute(f"SELECT {COLUMNS} FROM ({audit.FILTER_OUTCOMES_SQL}) ORDER BY ALL").fetchall()
    got = audit.audited_filters(spark, folder).select(*COLUMNS.split(", ")).collect()
    assert sorted(map(tuple, got)) == expected and len(got) % 600 == 0


def failed_by_hand(rows: list[tuple]) -> list[set[str]]:
    found = []
    for doc_id, text, _ in rows:
        text, fails = text or "", set()
        words = text.split(" ") if text else []
        fails |= {"A"} if len(words) < 100 else set()
        fails |= {"B"} if len(set(words)) * 100 < 80 * len(words) else set()
        fails |= {"C"} if sum(c in audit.CAPITALS for c in text) * 100 > 10 * len(text) else set()
        fails |= {"D"} if set(text) & set("#$%&*|") else set()
        fails |= {"E"} if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows) else set()
        found.append(fails)
    return found


def test_orders_equal_running_the_filters(spark, monkeypatch):
    monkeypatch.setattr(audit, "TEXTS_PER_SKETCH", 7)  # several sketches
    long = " ".join(f"w{i}" for i in range(120))
    # Made up: copies with gaps between them, a repeated row, missing values, and texts that fail several filters.
    texts = [long, long, long.upper(), f"{long} é$", "A#", "", None, "a " * 150 + "b", long, "x y z", "x y z"]
    rows = [(i, t, "fr" if i % 3 else None) for i, t in enumerate(texts)] + [(1, long, "fr"), (None, long, "fr"), (None, None, "fr")]
    docs = spark.createDataFrame([(*r, 5, True) for r in rows], "doc_id long, text string, lang string, failed int, possible boolean").repartition(3)
    labels = spark.createDataFrame([(0, 1, None), (1, 1, 1), (2, 0, 1), (2, None, 0), (8, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {0, 1, 8}, {1, 2, 8}
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit.filter_outcomes(docs, labels).collect()}
    failed, expected = failed_by_hand(rows), {}
    for part in ("", "fr"):
        own = [(r[0], f) for r, f in zip(rows, failed, strict=True) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                lost = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                gone = sum(name in f for _, f in own) - len(lost)
                ids = [i for i, _ in lost]
                expected[part, order, step] = [len(left), len(lost), gone, sum(f == {name} for _, f in own), sum(i in good for i in ids), sum(i in toxic for i in ids)]
    for (part, order, step), row in expected.items():
        total = sum(r[1] for (p, o, s), r in expected.items() if p == part and o[s - 1] == order[step - 1])
        assert got.pop((part, order, step)) == (*row, total)
    assert not got


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit.filter_outcomes(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
