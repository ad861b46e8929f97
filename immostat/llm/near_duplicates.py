"""Near-duplicate documents by order min-hashing, verified by banded alignment.

A sketch holds the smallest few word windows of a text under one hash function, in
the order in which they stand in the text. Texts that differ by few edits share
many of their sketches; texts that hold the same words in another order do not.
Texts that share a sketch are candidates, and an alignment of their windows decides.

Any number of texts can share a sketch, because they are edited copies of each other
or quote the same passage. They never meet in all pairs. In each round every sketch names one
leader, from another class of near duplicates than before, and the other texts are compared with
leaders only. What a round costs thus grows with the number of texts, however many share a sketch.

What the rounds leave is compared in the end, so that no link between candidates is lost. Texts that still share a crowded sketch
with another class meet only where their rarest windows allow a near duplicate at all: of two texts that have
most windows in common, each holds one of them among its own rarest few. Before all of these meet, each text outside the
largest class of its crowd is compared with the members of that class that were edited least, as long as this finds
links: they are the likeliest to be near it, and one link spares the text the comparison with all the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.hashing import BASE, Hashes, chunks, mixed
from immostat.llm.repeated_words import words_in
from immostat.llm.tables import documents, id_and_text, saved
from immostat.session import broadcast_if_small

WINDOW = 5
SIMILARITY = 0.8
# Two texts with a similarity of 0.8 share a sketch of three windows in half of all cases,
# so of 20 sketches they share none once in about a million.
SKETCHES = 20
IN_SKETCH = 3
SKETCHED = "doc_id long, windows int, text_key long, sketches array<long>"
ALIGNED = "a long, b long, similarity double"
PARTS = "doc_id long, parts array<long>"
# In the first round a text meets the leaders of all its sketches, then only the most likely one.
ROUNDS = 2
# Of sketches that no more texts share, all pairs are compared in the end, which is a few for each text.
# This drops none of the others: all texts with a sketch that more texts share are paired by their rarest windows.
CROWD = 4
CELLS = 2_000_000


def text_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each window of five words, where each text's windows start, and a hash for each whole text.

    A shorter text that has words at all has one window, the whole of it.
    """
    names, texts = words_in(batch)
    hashes, counts = Hashes(names), np.diff(texts)
    windows = np.where(counts > 0, np.maximum(counts - (WINDOW - 1), 1), 0)
    ends = np.cumsum(windows)
    starts = np.repeat(texts[:-1] - ends + windows, windows) + np.arange(ends[-1] if len(ends) else 0)
    return hashes.of(starts, np.minimum(starts + WINDOW, np.repeat(texts[1:], windows))), np.append(0, ends), hashes.of(texts[:-1], texts[1:])


def numbered(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Makes the values of a text distinct: the second occurrence of one differs from the first, and so on."""
    order = np.lexsort((np.arange(len(values)), values, text))
    new = np.append(True, (values[order][1:] != values[order][:-1]) | (text[order][1:] != text[order][:-1]))[: len(order)]
    heads = np.flatnonzero(new)
    occurrence = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    out = np.empty(len(values), np.uint64)
    out[order] = mixed(values[order] + occurrence.astype(np.uint64) * np.uint64(BASE))
    return out


def order_sketches(windows: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """A row of sketches for each text; all texts must have windows."""
    sizes = np.diff(texts)
    values = numbered(windows, np.repeat(np.arange(len(sizes)), sizes))
    seeds = mixed(np.arange(1, 2 * SKETCHES + 1)) | np.uint64(1)
    sketches = np.empty((len(sizes), SKETCHES), np.int64)
    most = np.uint64(2**64 - 1)
    for k in range(SKETCHES):
        ranked = (values ^ seeds[2 * k]) * seeds[2 * k + 1]
        chosen = np.zeros(len(values), bool)
        for _ in range(IN_SKETCH):
            least = ranked == np.repeat(np.minimum.reduceat(ranked, texts[:-1]), sizes)
            chosen |= least
            ranked[least] = most
        # The sum weighs each chosen window by its place in the order.
        places = np.flatnonzero(chosen)
        text = np.searchsorted(texts, places, side="right") - 1
        heads = np.searchsorted(places, texts[:-1])
        rank = (np.arange(len(places)) - heads[text]).astype(np.uint64)
        sums = np.add.reduceat(mixed(values[places] + rank), heads)
        sketches[:, k] = mixed(sums + seeds[k]).view(np.int64)
    return sketches


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch):
            windows, texts, keys = text_windows(chunk)
            sizes = np.diff(texts)
            full = np.flatnonzero(sizes)
            rows = order_sketches(windows, np.append(0, np.cumsum(sizes[full]))) if len(full) else np.zeros((0, SKETCHES), np.int64)
            ends = np.append(0, np.cumsum(np.where(sizes > 0, SKETCHES, 0))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], pa.array(sizes.astype(np.int32)), pa.array(keys.view(np.int64)), lists], ["doc_id", "windows", "text_key", "sketches"]
            )


def aligned_windows(pairs: list[tuple[np.ndarray, np.ndarray]], least: float) -> np.ndarray:
    """How many windows of each pair match in order, as far as a similarity of ``least`` allows them to shift.

    All pairs are aligned side by side, one window of the first texts at a time.
    """
    longest_a, longest_b = (max(len(p[i]) for p in pairs) for i in (0, 1))
    half = max(max(len(a), len(b)) - int(np.ceil(least / (1 + least) * (len(a) + len(b)))) for a, b in pairs) + 1
    half = max(half, 1)
    width = 2 * half + 1
    first = np.zeros((longest_a, len(pairs), 1), np.uint64)
    second = np.full((len(pairs), max(longest_a, longest_b) + width), 1, np.uint64)  # 0 and 1 stand for no window
    for i, (a, b) in enumerate(pairs):
        first[: len(a), i, 0] = a
        second[i, half : half + len(b)] = b
    matched = np.zeros((len(pairs), width + 1), np.int32)
    for i in range(longest_a):
        step = matched[:, :-1] + (second[:, i : i + width] == first[i])
        np.maximum(step, matched[:, 1:], out=step)
        np.maximum.accumulate(step, axis=1, out=matched[:, :-1])
    return matched.max(axis=1)


def could_match(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether enough windows are common at all, in whatever order."""
    needed = least / (1 + least) * (len(a) + len(b))
    if min(len(a), len(b)) < needed:
        return False
    return np.count_nonzero(np.isin(a, b)) >= needed


def align(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The pairs of texts whose matching windows make up at least the share ``least`` of all their windows."""
    for batch in batches:
        for chunk in chunks(batch, column="text"):
            sides = []
            for column in ("text", "text_b"):
                windows, texts, _ = text_windows(pa.RecordBatch.from_arrays([chunk[column]], ["text"]))
                sides.append([windows[a:b] for a, b in zip(texts, texts[1:], strict=False)])
            near = [i for i, (a, b) in enumerate(zip(*sides, strict=True)) if could_match(a, b, least)]
            near.sort(key=lambda i: len(sides[0][i]))
            found, group = [], []
            for n, i in enumerate(near):
                group.append(i)
                following = len(sides[0][near[n + 1]]) if n + 1 < len(near) else 0
                if not following or (len(group) + 1) * following > CELLS // 8 or following > 1.2 * len(sides[0][group[0]]) + 20:
                    matches = aligned_windows([(sides[0][j], sides[1][j]) for j in group], least)
                    totals = np.array([len(sides[0][j]) + len(sides[1][j]) for j in group])
                    found += zip(group, matches / (totals - matches), strict=True)
                    group = []
            found = [(i, s) for i, s in found if s >= least]
            kept = chunk.take(pa.array([i for i, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([kept["a"], kept["b"], pa.array([s for _, s in found], pa.float64())], ["a", "b", "similarity"])


def verified(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) that an alignment of their texts confirms."""
    texts = docs.select(F.col("doc_id").alias("a"), "text")
    others = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(others, "b").join(texts, "a").select("a", "b", "text", "text_b").mapInArrow(lambda batches: align(batches, least), ALIGNED)


def could_be_near(least: float) -> Column:
    """Whether two texts with ``windows`` and ``windows_b`` windows could have enough of them in common."""
    return F.least("windows", "windows_b") >= least * F.greatest("windows", "windows_b") - 1e-6


def pair_of(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def with_classes(keys: DataFrame, members: DataFrame | None) -> DataFrame:
    """``keys`` (sketch, doc_id, windows) with the class that each text belongs to by now."""
    if members is None:
        return keys.withColumn("class_id", F.col("doc_id"))
    return keys.join(members, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))


def led_pairs(keys: DataFrame, compared: DataFrame, least: float, turn: int) -> DataFrame:
    """Pairs (a, b) to compare in one round: each text with texts of other classes that lead a sketch they share."""
    drawn = F.struct(F.xxhash64("class_id", "sketch", F.lit(turn)), F.xxhash64("doc_id", "sketch", F.lit(turn)))
    leaders = saved(
        keys.groupBy("sketch")
        .agg(F.min_by(F.struct("doc_id", "windows", "class_id"), drawn).alias("lead"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
        .where("low < high")
        .select("sketch", F.col("lead.doc_id").alias("leader"), F.col("lead.windows").alias("windows_b"), F.col("lead.class_id").alias("led")),
        "leaders",
    )
    met = keys.join(broadcast_if_small(leaders), "sketch").where((F.col("class_id") != F.col("led")) & could_be_near(least))
    shared = met.groupBy("doc_id", "leader").agg(F.count(F.lit(1)).alias("n")).withColumns(dict(zip("ab", pair_of("doc_id", "leader"), strict=True)))
    fresh = shared.join(compared, ["a", "b"], "left_anti")
    if turn == 0:
        return fresh.select("a", "b").distinct()
    return fresh.groupBy("doc_id").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader")).select(*pair_of("doc_id", "leader")).distinct()


def pairs_of_few(keys: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of texts in different classes that share a sketch with at most ``CROWD`` texts; ``pairs_of_crowds`` returns the others."""
    sizes = keys.groupBy("sketch").agg(F.count(F.lit(1)).alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    few = keys.join(sizes.where((F.col("n") <= CROWD) & (F.col("low") < F.col("high"))).select("sketch"), "sketch")
    others = few.select("sketch", F.col("doc_id").alias("other"), F.col("windows").alias("windows_b"), F.col("class_id").alias("class_b"))
    met = few.join(others, "sketch").where((F.col("class_id") < F.col("class_b")) & could_be_near(least))
    return met.select(*pair_of("doc_id", "other")).distinct()


def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text, repeated ones told apart."""
    for batch in batches:
        for chunk in chunks(batch):
            windows, texts, _ = text_windows(chunk)
            parts = numbered(windows, np.repeat(np.arange(chunk.num_rows), np.diff(texts))).view(np.int64)
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.ListArray.from_arrays(pa.array(texts.astype(np.int32)), pa.array(parts))], ["doc_id", "parts"])


def rarest_windows(texts: DataFrame, least: float) -> DataFrame:
    """``doc_id``, ``part`` and ``place`` of the rarest windows of each text that other ``texts`` have too.

    Texts with x and y windows are near duplicates only with ``least`` times the larger number in common. In
    order of rarity, the first of these thus stands within the first x - ``least`` * x windows of the
    one and y - ``least`` * y of the other, or right behind them. No further windows are returned.
    """
    parts = saved(texts.mapInArrow(list_windows, PARTS), "windows")
    each = parts.select("doc_id", F.size("parts").alias("windows"), F.explode("parts").alias("part"))
    common = each.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = each.join(common, "part").groupBy("doc_id", "windows").agg(F.sort_array(F.collect_list(F.struct("n", "part"))).alias("common"))
    # Windows of one text only are the rarest of all and match nothing, so their number is enough.
    own = F.col("windows") - F.size("common")
    first = F.floor((1 - least) * F.col("windows") + 1e-6).cast("int") + 1 - own
    placed = ranked.select("doc_id", own.alias("own"), F.posexplode(F.slice("common", 1, F.greatest(first, F.lit(0)))).alias("behind", "window"))
    return placed.select("doc_id", "window.part", (F.col("own") + F.col("behind")).alias("place"))


def crowded_windows(keys: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """``doc_id``, ``windows``, ``part`` and ``place`` of the rarest windows of all texts that share a sketch with more than ``CROWD`` texts."""
    sizes = keys.groupBy("sketch").agg(F.count(F.lit(1)).alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    crowds = sizes.where((F.col("n") > CROWD) & (F.col("low") < F.col("high"))).select("sketch")
    members = saved(keys.join(crowds, "sketch").select("doc_id", "windows").distinct(), "crowds")
    texts = docs.join(members.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return saved(rarest_windows(texts, least).join(members, "doc_id"), "rarest-windows")


def beside_largest(held: DataFrame, turn: int = 0) -> DataFrame:
    """Those rows of ``held`` whose window another class holds in more texts, with the ``member`` of that class that has the fewest rarer windows.

    Windows that an edit made are rare, so this is the member that was edited least.
    """
    first = F.min_by(F.struct("doc_id", "windows", "class_id", "place"), F.struct("place", F.xxhash64("doc_id", "part", F.lit(turn))))
    by_class = held.groupBy("part", "class_id").agg(F.count(F.lit(1)).alias("n"), first.alias("member"))
    largest = by_class.groupBy("part").agg(F.max_by("member", F.struct("n", -F.col("member.place"), "class_id")).alias("member"), F.count(F.lit(1)).alias("classes"))
    return held.join(largest.where("classes > 1").drop("classes"), "part").where("class_id != member.class_id")


def could_share(least: float) -> Column:
    """Whether two texts of different classes can be near duplicates if a window at ``place`` and ``place_b`` is the rarest they share."""
    left = F.least(F.col("windows") - F.col("place"), F.col("windows_b") - F.col("place_b"))
    enough = left >= least / (1 + least) * (F.col("windows") + F.col("windows_b")) - 1e-6
    return (F.col("class_id") != F.col("class_id_b")) & could_be_near(least) & enough


def pairs_with_largest(held: DataFrame, compared: DataFrame, least: float, turn: int) -> DataFrame:
    """Pairs (a, b) of texts outside the largest class that holds one of their rare windows, and a member of that class."""
    met = beside_largest(held, turn).select("*", *[F.col(f"member.{c}").alias(f"{c}_b") for c in ("doc_id", "windows", "class_id", "place")])
    return met.where(could_share(least)).select(*pair_of("doc_id", "doc_id_b")).distinct().join(compared, ["a", "b"], "left_anti")


def pairs_of_crowds(held: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) that could be near duplicates, of texts in different classes that hold the same rare window."""
    # The texts of the largest class that holds a window are not paired with each other.
    others = held.select("part", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "windows", "class_id", "place")])
    met = beside_largest(held).drop("member").join(others, "part").where(could_share(least))
    return met.select(*pair_of("doc_id", "doc_id_b")).distinct()


def classes(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id that links lead to, for every document with a link.

    Each round passes the smallest known id on to all neighbours, and then from
    each document to those that refer to it, which halves the way that is left.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("doc_id")).alias("class_id")), "classes")
    while True:
        heard = both.join(labels, F.col("b") == F.col("doc_id")).groupBy(F.col("a").alias("doc_id")).agg(F.min("class_id").alias("heard"))
        beyond = labels.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("beyond"))
        after = saved(
            labels.join(heard, "doc_id").join(beyond, "class_id").select("doc_id", F.least("heard", "beyond").alias("class_id"), (F.least("heard", "beyond") < F.col("class_id")).alias("moved")),
            "classes",
        )
        labels = after.select("doc_id", "class_id")
        if after.where("moved").isEmpty():
            return labels


def merged(members: DataFrame | None, links: DataFrame) -> DataFrame:
    """``members`` (doc_id, class_id) after the classes that ``links`` (a, b) connect have become one."""
    if members is None:
        return classes(links)
    ends = links.select("a", "b")
    for end in "ab":
        own = members.select(F.col("doc_id").alias(end), F.col("class_id").alias("own"))
        ends = ends.join(own, end, "left").withColumn(end, F.coalesce("own", end)).drop("own")
    joined = classes(ends.where("a != b"))
    moved = members.join(joined.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("new")), "class_id", "left")
    known = moved.select("doc_id", F.coalesce("new", "class_id").alias("class_id"))
    return saved(known.unionByName(joined.join(members, "doc_id", "left_anti")), "members")


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document; near duplicates share the smallest ``doc_id`` among them.

    Two texts are near duplicates when the windows of five words that match in
    order make up at least ``least`` of all windows of both. Classes also join
    documents that are linked through others. Texts with the same words are
    copies and need no comparison; texts without words are copies of each other.
    Candidates are compared in rounds, and in the end in all pairs that the rounds leave (see above).
    Rows without a ``doc_id`` are left out; rows that repeat one count once.
    """
    known = id_and_text(docs).where("doc_id is not null")
    sketched = saved(known.mapInArrow(sketch, SKETCHED), "sketches")
    copies = saved(sketched.groupBy("text_key", "windows").agg(F.min("doc_id").alias("copy_of")), "copies")
    firsts = sketched.join(copies.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    keys = saved(firsts.select("doc_id", "windows", F.explode(F.array_distinct("sketches")).alias("sketch")), "sketch-keys")
    shared = keys.groupBy("sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sketch")
    keys = saved(keys.join(shared, "sketch"), "shared-sketches")
    compared, members = saved(keys.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).where("false"), "pairs"), None
    for turn in range(ROUNDS):
        pairs = saved(led_pairs(with_classes(keys, members), compared, least, turn), "pairs")
        near = saved(verified(pairs, known, least), "near")
        compared = compared.unionByName(pairs)
        members = members if near.isEmpty() else merged(members, near)
    held, turn, found = crowded_windows(with_classes(keys, members), known, least), 0, True
    while found:
        pairs = saved(pairs_with_largest(with_classes(held, members), compared, least, turn), "pairs")
        near = saved(verified(pairs, known, least), "near")
        compared = compared.unionByName(pairs)
        found, turn = not near.isEmpty(), turn + 1
        members = merged(members, near) if found else members
    rest = pairs_of_few(with_classes(keys, members), least).union(pairs_of_crowds(with_classes(held, members), least)).distinct()
    rest = saved(rest.join(compared, ["a", "b"], "left_anti"), "pairs")
    near = saved(verified(rest, known, least), "near")
    if members is None or not near.isEmpty():
        members = merged(members, near)
    return (
        sketched.select("doc_id", "text_key", "windows")
        .join(copies, ["text_key", "windows"])
        .join(members.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left")
        .select("doc_id", F.coalesce("class_id", "copy_of").alias("class_id"))
    )


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with all their columns, one document of each class: that with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays. Rows without one are not compared and all stay.
    """
    kept = near_duplicates(docs, least).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null")).select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(documents(spark, folder))
