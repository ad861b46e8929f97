"""What each of several document filters adds to the others, in every order in which they could run.

Four filters judge a text by itself; the fifth rejects texts that an earlier document
has already. To find those without shuffling all texts, texts are first counted in
Bloom filters with counters, which all tasks' counts are merged into. A text with a counter
that was raised only once has no copy. Only the others are grouped by their full text,
to find the first document of each.

What a document fails makes up a number with a bit for each filter. How many
documents have which number is enough to tell the outcome of every order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.tables import documents, id_and_text, saved, words_of
from immostat.session import table_path

FILTERS = "ABCDE"
BITS = {name: 1 << i for i, name in enumerate(FILTERS)}
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = r"[#$%&*|]"

# Each text raises PROBES counters of one sketch, told by different bits of its hash.
CELLS = 1 << 19
PROBES = (12, 28, 44)
# With so many texts in a sketch, about one in a hundred without a copy is taken for one with copies.
TEXTS_PER_SKETCH = CELLS // 12
# All tasks get all sketches, 64 KB each. Where texts are so many that these are full, more of them are grouped in vain.
MAX_SKETCHES = 4096
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
OUTCOMES = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)


def own_failures() -> Column:
    """Which of the filters that look at nothing but the text it fails."""
    conditions = {
        "A": F.size("_words") < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct("_words")) < MIN_DISTINCT_PERCENT * F.size("_words"),
        "C": 100 * (F.length("text") - F.length(F.translate("text", CAPITALS, ""))) > MAX_CAPITAL_PERCENT * F.length("text"),
        "D": F.col("text").rlike(SYMBOLS),
    }
    return sum((F.when(c, BITS[name]).otherwise(0) for name, c in conditions.items()), F.lit(0))


def count_texts(batches: Iterator[pa.RecordBatch], sketches: int) -> Iterator[pa.RecordBatch]:
    """Per sketch the counters that the texts of a task raise once, and those that they raise more often."""
    hashes = np.concatenate([np.zeros(0, np.int64), *(b["text_hash"].to_numpy() for b in batches)])
    hashes = hashes[np.argsort(hashes % sketches, kind="stable")]
    for own in np.split(hashes, np.flatnonzero(np.diff(hashes % sketches)) + 1) if len(hashes) else []:
        raised = np.bincount(np.concatenate([own >> shift & (CELLS - 1) for shift in PROBES]))
        once, more = (np.flatnonzero(x).astype("<u4").tobytes() for x in (raised == 1, raised > 1))
        yield pa.RecordBatch.from_pydict({"sketch": pa.array([int(own[0] % sketches)], pa.int64()), "once": [once], "more": [more]})


def merge_counts(table: pa.Table) -> pa.Table:
    """One sketch from the counts of all tasks: a bit for each counter, set if it was raised more than once."""
    raised = np.zeros(CELLS, np.uint8)
    for column, by in (("once", 1), ("more", 2)):
        for cells in table[column]:
            cells = np.frombuffer(cells.as_buffer(), "<u4")
            raised[cells] = np.minimum(raised[cells] + by, 2)
    bits = np.packbits(raised == 2, bitorder="little").view("<i8")
    return pa.table({"sketch": table["sketch"][:1], "bits": pa.array([bits], pa.list_(pa.int64()))})


def with_possible_copies(texts: DataFrame, sketches: DataFrame, n: int) -> DataFrame:
    """Adds ``possible``: whether other documents may have the same text, by its ``text_hash``."""
    cells = [F.shiftright("text_hash", shift).bitwiseAND(CELLS - 1) for shift in PROBES]
    raised = [F.getbit(F.get("_bits", F.shiftright(cell, 6).cast("int")), (cell % 64).cast("int")) == 1 for cell in cells]
    sketches = sketches.select(F.col("sketch").alias("_sketch"), F.col("bits").alias("_bits"))
    joined = texts.join(F.broadcast(sketches), F.pmod("text_hash", F.lit(n)) == F.col("_sketch"))
    return joined.withColumn("possible", raised[0] & raised[1] & raised[2]).drop("_sketch", "_bits")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``failed``, a number with a bit for each filter that a document fails.

    The last filter fails where a document with a smaller ``doc_id`` has the same text.
    Rows that repeat a ``doc_id`` are not smaller than each other, and a row without one
    never fails it. A null text is empty, a null language the empty string.
    """
    texts = id_and_text(docs, F.coalesce("lang", F.lit("")).alias("part")).withColumn("text_hash", F.xxhash64("text"))
    facts = saved(texts.withColumn("_words", words_of("text")).select("doc_id", "part", "text_hash", own_failures().alias("failed")), "failures")
    n = min(MAX_SKETCHES, facts.count() // TEXTS_PER_SKETCH + 1)
    counts = facts.select("text_hash").mapInArrow(lambda batches: count_texts(batches, n), "sketch long, once binary, more binary")
    sketches = saved(counts.groupBy("sketch").applyInArrow(merge_counts, "sketch long, bits array<long>"), "sketches")
    shared = with_possible_copies(texts.select("doc_id", "text", "text_hash"), sketches, n).where("possible")
    first = shared.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.xxhash64("text").alias("text_hash"), F.lit(True).alias("first"))
    later = F.col("possible") & F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (
        with_possible_copies(facts, sketches, n)
        .join(first, ["doc_id", "text_hash"], "left")
        .select("doc_id", "part", (F.col("failed") + F.when(later, BITS["E"]).otherwise(0)).alias("failed"))
    )


def outcomes(table: pa.Table) -> pa.Table:
    """All orders of the filters for one part, from how many documents fail which of them."""
    failed = table["failed"].to_numpy()
    n, good, toxic = (table[c].to_numpy() for c in ("n", "good", "toxic"))
    part, rows, over_all = table["part"][0].as_py(), [], Counter()
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            fails, reached = failed & BITS[name] > 0, failed & before == 0
            lost = fails & reached
            over_all[name] += int(n[lost].sum())
            measures = [n[~fails & reached], n[lost], n[fails & ~reached], n[failed == BITS[name]], good[lost], toxic[lost]]
            rows.append(["".join(order), step, *(int(x.sum()) for x in measures)])
            before |= BITS[name]
    orders, steps, *measures = map(list, zip(*rows, strict=True))
    shapley = [over_all[order[step - 1]] for order, step in zip(orders, steps, strict=True)]
    places = {"part": [part] * len(rows), "filter_order": orders, "step": pa.array(steps, pa.int32())}
    return pa.table(places | dict(zip(MEASURES, [*measures, shapley], strict=True)))


def filter_outcomes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter keeps and removes at each step of all 120 orders, per language of ``docs``.

    ``kept`` and ``removed`` count documents; ``redundant`` ones fail the filter but are
    gone already; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are
    removed ones that ``labels`` has with ``quality`` or ``toxic`` of 1. ``shapley`` sums what the filter
    removes over all orders; divided by 120 it is the filter's fair share. An empty
    table gives an empty result. Documents without a label count as neither good nor
    toxic; of labels that repeat a ``doc_id``, one that says so is enough.
    """
    told = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = (
        failed_filters(docs)
        .join(told, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    return counts.groupBy("part").applyInArrow(outcomes, OUTCOMES)


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The outcomes of all filter orders over the ``documents`` and ``labels`` of a folder."""
    return filter_outcomes(documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


FILTER_OUTCOMES_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), failures AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS bad,
         (len(words) < 100)::INT + 2 * (100 * len(list_distinct(words)) < 80 * len(words))::INT
         + 4 * (100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text))::INT
         + 8 * regexp_matches(text, '[#$%&*|]')::INT
         + 16 * (texts.doc_id > min(texts.doc_id) OVER (PARTITION BY text))::INT AS failed
  FROM texts LEFT JOIN labels USING (doc_id)
), filters AS (SELECT * FROM (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)) f(name, bit)
), orders AS (
  SELECT concat(a.name, b.name, c.name, d.name, e.name) AS filter_order, [a.bit, b.bit, c.bit, d.bit, e.bit] AS bits
  FROM filters a, filters b, filters c, filters d, filters e WHERE a.bit | b.bit | c.bit | d.bit | e.bit = 31
), steps AS (
  SELECT filter_order, step::INT AS step, bits[step] AS bit, coalesce(list_sum(bits[1:step - 1]), 0)::INT AS before
  FROM orders, range(1, 6) s(step)
), counted AS (
  SELECT part, filter_order, step, bit, count_if(failed & (before | bit) = 0) AS kept,
         count_if(failed & bit > 0 AND failed & before = 0) AS removed,
         count_if(failed & bit > 0 AND failed & before > 0) AS redundant, count_if(failed = bit) AS unique_fails,
         count_if(good AND failed & bit > 0 AND failed & before = 0) AS good_lost,
         count_if(bad AND failed & bit > 0 AND failed & before = 0) AS toxic_lost
  FROM failures, steps GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, bit)::BIGINT AS shapley
FROM counted
"""
