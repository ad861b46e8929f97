"""Quality rules: text statistics, and lines that many documents of a source share.

A line that recurs in many documents of one source is page furniture rather than
text. Such lines are removed, and a document that hardly holds anything else is
rejected. Everything is built from column functions; lines are
shuffled as hashes for the counting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.shingles import TO_END, with_window_hashes
from immostat.llm.tables import documents, id_and_text, saved, words_of
from immostat.session import broadcast_if_small

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A line is furniture when more documents of its source hold it than this number and this share of them.
MAX_DOCUMENTS = 20
MAX_SHARE = 0.04
# Documents of which less than this share of characters is left are rejected.
MIN_LEFT = 0.5
# Each number puts hashes in an order of its own; a sketch takes the smallest hash in four of them.
SKETCH_HASHES = 4
ORDERS = [(i * 0x9E3779B97F4A7C15) % 2**64 - 2**63 for i in range(1, 4 * SKETCH_HASHES + 1)]


def text_statistics(docs: DataFrame, *others: str) -> DataFrame:
    """Per document: ``n_chars``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    A null text counts as empty. ``n_repeat_words`` counts the words inside
    8-word windows that occur at least twice in the text, each word once.
    """
    df = id_and_text(docs, *others).withColumn("_words", words_of("text"))
    df = with_window_hashes(df, "_words", REPEAT_WINDOW, "_windows")
    df = df.withColumn("_lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return df.select(
        "doc_id",
        *others,
        F.length("text").cast("long").alias("n_chars"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0))
        .otherwise(_covered_words("_windows", REPEAT_WINDOW))
        .cast("long")
        .alias("n_repeat_words"),
    )


def _covered_words(windows: str, size: int) -> Column:
    """How many words lie inside windows whose hash occurs more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.named_struct(F.lit("h"), h, F.lit("i"), i)))
    # A lambda over a one-element array names a value, so that it is computed once.
    twice = F.transform(
        F.array(placed),
        lambda s: F.flatten(
            F.zip_with(
                s,
                F.slice(s, 2, TO_END),
                lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
            )
        ),
    )[0]
    starts = F.transform(F.array(F.sort_array(F.array_distinct(twice))), lambda p: _gaps(p, size))[0]
    return F.aggregate(starts, F.lit(0), lambda total, n: total + n)


def _gaps(starts: Column, size: int) -> Column:
    following = F.slice(starts, 2, TO_END)
    return F.zip_with(starts, following, lambda a, b: F.least(F.lit(size), F.coalesce(b - a, F.lit(size))))


def normalised_line(line: Column) -> Column:
    """Lines that differ only in case, digits or white space count as one line."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\p{Nd}+", "0"), r"[\x20\x09-\x0D]+", " "))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Adds ``_row``, a hash that only rows with equal ``doc_id``, ``source`` and ``text`` share."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "source", F.coalesce("text", F.lit(""))))


def word_pairs(line: Column) -> Column:
    """A hash for the first word of a line and for each two neighbouring words."""
    words = F.transform(F.split(F.concat(F.lit(" "), line), " "), lambda w: F.xxhash64(w))
    return F.transform(F.array(words), lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, TO_END), lambda a, b: F.xxhash64(a, b)))[0]


def with_lines(docs: DataFrame) -> DataFrame:
    """``_row`` and ``source`` with the lines that hold a word, as they stand and normalised, and the hashes of the latter."""
    return (
        id_and_text(docs, "source", "_row")
        .withColumn("_lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("_normalised", F.transform("_lines", normalised_line))
        .select("_row", "source", "_lines", "_normalised", F.transform("_normalised", lambda x: F.xxhash64(x)).alias("_hashes"))
    )


def document_lines(docs: DataFrame) -> DataFrame:
    """Per row key a hash of the text, and the length and hash of each line."""
    measured = F.zip_with("_lines", "_hashes", lambda x, h: F.named_struct(F.lit("n"), F.length(x), F.lit("line"), h))
    return with_lines(docs).select("_row", "source", F.xxhash64("_hashes").alias("text_key"), measured.alias("lines"))


def rests_of_texts(docs: DataFrame, common: DataFrame) -> DataFrame:
    """For each text with lines of ``common`` (source, line, most): the line, and sketches of the text without it.

    Such a sketch joins the smallest hashes of the word pairs in all other lines, in
    several orders. Two texts that are edited copies of each other mostly share a
    sketch for each line; texts that have only that line in common do not.
    """
    # Each of these lines is in over MAX_SHARE of a source's texts, so a source has at most 1 / MAX_SHARE times the lines of a mean text.
    wanted = saved(common.groupBy(F.col("source").alias("_source")).agg(F.first("most").alias("most"), F.collect_set("line").alias("wanted")), "wanted-lines")
    df = (
        with_lines(docs)
        .join(broadcast_if_small(wanted), F.col("source").eqNullSafe(F.col("_source")))
        .where(F.arrays_overlap("_hashes", "wanted"))
        .withColumn("_pairs", F.transform("_normalised", word_pairs))
    )
    df = df.withColumns({f"_least_{i}": _smallest("_pairs", order) for i, order in enumerate(ORDERS)})
    rests = [_least_of_others(f"_least_{i}") for i in range(len(ORDERS))]
    sketches = [reduce(lambda x, y: F.zip_with(x, y, lambda a, b: F.xxhash64(a, b)), rests[i : i + SKETCH_HASHES]) for i in range(0, len(ORDERS), SKETCH_HASHES)]
    names = [f"rest_{i}" for i in range(len(sketches))]
    df = df.select("source", "most", "wanted", "_hashes", *[c.alias(name) for name, c in zip(names, sketches, strict=True)], F.xxhash64("_hashes").alias("text_key"))
    held = F.filter(F.arrays_zip(F.col("_hashes").alias("line"), *names), lambda x: F.array_contains("wanted", x["line"]))
    return df.select("source", "most", "text_key", F.inline(held)).select(
        "source", "line", "most", "text_key", F.explode(F.array(*[F.xxhash64("source", "line", F.lit(i), name) for i, name in enumerate(names)])).alias("rest")
    )


def _smallest(pairs: str, order: int) -> Column:
    """The smallest hash of each line in one order."""
    return F.transform(pairs, lambda line: F.array_min(F.transform(line, lambda h: h.bitwiseXOR(F.lit(order)))))


def _least_of_others(least: str) -> Column:
    """For each line the smallest value of the lines that differ from it; null where there are none."""
    two = F.slice(F.sort_array(F.array_distinct(least)), 1, 2)
    return F.transform(F.array(two), lambda t: F.transform(least, lambda x: F.when(x == F.get(t, F.lit(0)), F.get(t, F.lit(1))).otherwise(F.get(t, F.lit(0)))))[0]


def widespread(texts: DataFrame, lines: DataFrame, max_documents: int) -> DataFrame:
    """``source`` and ``line`` of the lines that more texts of a source hold than its ``most``; equal texts count once."""
    held = lines.groupBy("source", "line", "text_key").agg(F.lit(1).alias("_one")).groupBy("source", "line").agg(F.count(F.lit(1)).alias("n_texts"))
    sizes = texts.groupBy("source", "text_key").agg(F.lit(1).alias("_one")).groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("n_all"))
    return (
        held.where(F.col("n_texts") > max_documents)
        .join(sizes, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("most", F.greatest(F.lit(max_documents), MAX_SHARE * F.col("n_all")))
        .where("n_texts > most")
        .select("source", "line", "most")
    )


def furniture(docs: DataFrame, texts: DataFrame, lines: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``source`` and ``line`` of the lines that too many documents of the source hold, edited copies counted once.

    Too many are more than ``max_documents`` and more than ``MAX_SHARE`` of the source's
    documents. Documents count as copies for a line when the rest of their texts is
    nearly the same too: each goes by its most widespread sketch, and those are counted.
    A notice thus counts once for every page it stands on, however little else the pages hold.
    """
    common = saved(widespread(texts, lines, max_documents), "widespread-lines")
    held = saved(rests_of_texts(docs, common).distinct(), "rests")
    sizes = held.groupBy("rest").agg(F.count(F.lit(1)).alias("n"))
    known_by = held.join(sizes, "rest").groupBy("source", "line", "most", "text_key").agg(F.max(F.struct("n", "rest"))["rest"].alias("known_by"))
    names = known_by.groupBy("source", "line", "most", "known_by").agg(F.lit(1).alias("_one"))
    return names.groupBy("source", "line", "most").agg(F.count(F.lit(1)).alias("n")).where("n > most").select("source", "line")


def furniture_by_document(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Per row key with furniture: the distinct hashes of those lines and the characters in them."""
    texts = saved(document_lines(docs), "lines")
    lines = texts.select("_row", "source", "text_key", F.posexplode("lines").alias("place", "_line")).select("_row", "source", "text_key", "place", "_line.*")
    common = furniture(docs, texts, lines, max_documents)
    same = lines["source"].eqNullSafe(common["source"]) & (lines["line"] == common["line"])
    # A set, because equal rows have one key.
    found = lines.join(common, same, "left_semi").groupBy("_row").agg(F.collect_set(F.struct("place", "n", "line")).alias("_found"))
    return found.select(
        "_row",
        F.aggregate("_found", F.lit(0).cast("long"), lambda total, x: total + x["n"]).alias("furniture_chars"),
        F.array_distinct("_found.line").alias("furniture"),
    )


def quality_verdicts(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Per document its text statistics, ``base_failed``, ``furniture_chars`` and ``kept``.

    ``base_failed`` marks texts under 20 words or with over 30 percent of their
    words in repeated windows. Other texts are kept if at least half of their
    characters lie outside the furniture of their source. Documents without a source
    form a source of their own. Extra columns are ignored; an empty table gives
    an empty result; rows with the same ``doc_id`` are judged one by one.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_chars") - F.col("furniture_chars")
    docs = with_row_key(docs.select("doc_id", "source", "text"))
    return (
        text_statistics(docs, "_row")
        .join(furniture_by_document(docs, max_documents), "_row", "left")
        .withColumn("furniture_chars", F.coalesce("furniture_chars", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= MIN_LEFT * F.col("n_chars")))
    )


def without_furniture(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The kept documents, their furniture lines removed, with all columns they came with.

    Each row stays or goes by its own verdict, also where rows share a ``doc_id`` or lack one.
    ``n_chars``, where there is such a column, is brought in line with the text.
    """
    # Saved first: a filter pushed below the statistics would compute each of their steps many times over.
    judged = saved(quality_verdicts(docs, max_documents).select("_row", "kept", "furniture"), "verdicts")
    verdicts = judged.where("kept").select(
        "_row", F.coalesce("furniture", F.array().cast("array<bigint>")).alias("_furniture")
    )
    # The row's own columns travel in one, so none of their names can clash.
    kept = with_row_key(docs.select("doc_id", "source", "text", F.struct("*").alias("_own"))).join(verdicts.dropDuplicates(["_row"]), "_row")
    furnished = F.transform(
        F.array(F.named_struct(F.lit("f"), F.col("_furniture"), F.lit("lines"), F.split("text", "\n"))),
        lambda x: F.array_join(F.filter(x["lines"], lambda y: ~F.array_contains(x["f"], F.xxhash64(normalised_line(y)))), "\n"),
    )[0]
    kept = kept.withColumn("_text", F.when(F.size("_furniture") == 0, F.col("text")).otherwise(furnished))
    columns = {c: F.col("_own")[c] for c in docs.columns} | {"text": F.col("_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[c.alias(name) for name, c in columns.items()])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    verdicts = quality_verdicts(documents(spark, folder))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "furniture_chars"
    )
