"""How far the vocabulary of each source lies from that of every other source and of its whole language.

The terms of a language are dealt out in blocks. In a block, each source's counts are
the leaves of a segment tree over the terms. Subtrees with the same counts are one node,
whichever sources and places they belong to. Two sources are compared by walking their
trees side by side; a pair of nodes that is met again has its price already. The
long stretches of rare terms that sources share or lack thus cost next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostat.llm.hashing import chunks, text_bytes, word_places
from immostat.llm.tables import documents, saved

# Terms are runs of letters and of characters beyond ASCII; only A to Z are put in lower case.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Counts (terms times sources) in the trees of one block, and in the pairs of trees compared side by side.
BLOCK_COUNTS = 1 << 16
COUNTED = "lang string, source string, term string, n long, documents long"
PRICED = "lang string, source string, part string, item string, value long"
NO_TERM = -1


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per source and term how often it occurs in a batch, and in how many documents."""
    for chunk in (c for batch in batches for c in chunks(batch, 16 << 20)):
        data, offsets = text_bytes(chunk["text"])
        data = TERM_BYTES[data]
        starts, ends, texts = word_places(data, offsets)
        ends_in_terms = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends_in_terms), pa.py_buffer(data[data != 32]))
        terms = terms.dictionary_encode()
        langs, sources = chunk["lang"].dictionary_encode(), chunk["source"].dictionary_encode()
        group = langs.indices.to_numpy() * np.int64(len(sources.dictionary)) + sources.indices.to_numpy()
        size = np.int64(len(terms.dictionary))
        found, n = np.unique(np.repeat(np.arange(chunk.num_rows), np.diff(texts)) * size + terms.indices.to_numpy(), return_counts=True)
        found, place, in_documents = np.unique(group[found // max(size, 1)] * size + found % max(size, 1), return_inverse=True, return_counts=True)
        group, term = np.divmod(found, max(size, 1))
        yield pa.RecordBatch.from_arrays(
            [
                langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                terms.dictionary.take(pa.array(term)),
                pa.array(np.bincount(place, n, len(found)).astype(np.int64)),
                pa.array(in_documents),
            ],
            [c.split()[0] for c in COUNTED.split(", ")],
        )


def share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (n + 2) / total)``, by long division so that nothing overflows."""
    rest, out = n + 2, np.zeros(np.broadcast(n, total).shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Segment trees of all rows: the different counts, the two children of each node by level, and the rows' roots.

    The number of columns must be a power of two. Equal subtrees share one node.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, children = nodes.reshape(counts.shape), []
    while nodes.shape[1] > 1:
        size = nodes.max() + 1
        pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        children.append(np.stack(np.divmod(pairs, size), axis=1))
        nodes = above.reshape(len(counts), -1)
    return leaves, children, nodes[:, 0]


def compare(tree: tuple[np.ndarray, list[np.ndarray], np.ndarray], totals: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The summed difference between the trees ``first[i]`` and ``second[i]`` for every i, each met pair of nodes priced once."""
    leaves, children, roots = tree
    pair, a, b, seen = np.arange(len(first)), roots[first], roots[second], []
    for level in reversed(children):
        pair, a, b = np.repeat(pair, 2), level[a].reshape(-1), level[b].reshape(-1)
        size = max(a.max(), b.max()) + 1
        met, again = np.unique((pair * size + a) * size + b, return_inverse=True)
        seen.append(again)
        (pair, b), a = np.divmod(met, size), None
        pair, a = np.divmod(pair, size)
    prices = difference(share(leaves[a], totals[first[pair]]), share(leaves[b], totals[second[pair]]))
    prices[leaves[a] == NO_TERM] = 0
    for again in reversed(seen):
        prices = prices[again].reshape(-1, 2).sum(axis=1)
    return prices


def price_block(found: pa.Table, groups: pa.Table) -> pa.Table:
    """Partial differences between all sources over the terms of a block, and each source's leading terms there.

    ``found`` has the counts above zero, ``groups`` all sources of the language with their totals.
    """
    sources = groups["source"].combine_chunks()
    totals = np.maximum(groups["total"].to_numpy(), 1)
    terms = found["term"].combine_chunks().dictionary_encode()
    term, row, n = terms.indices.to_numpy(), pc.index_in(found["source"], sources).to_numpy(), found["n"].to_numpy()
    in_lang = np.bincount(term, n, len(terms.dictionary)).astype(np.int64)
    # From frequent to rare, so that equal counts are neighbours.
    column = np.empty(len(in_lang), np.int64)
    column[np.argsort(-in_lang, kind="stable")] = np.arange(len(in_lang))
    counts = np.full((len(sources), 1 << max(0, len(in_lang) - 1).bit_length()), NO_TERM, np.int64)
    counts[:, : len(in_lang)] = 0
    counts[row, column[term]] = n
    tree, rows = trees(counts), []
    first, second = np.triu_indices(len(sources), 1)
    step = max(1, BLOCK_COUNTS // counts.shape[1])
    values = np.concatenate([np.zeros(0, np.int64), *(compare(tree, totals, first[i : i + step], second[i : i + step]) for i in range(0, len(first), step))])
    for a, b in ((first, second), (second, first)):
        rows.append(("pair", sources.take(pa.array(a)), sources.take(pa.array(b)), values))
    p, q = share(n, totals[row]), share(in_lang[term], np.maximum(groups["lang_total"].to_numpy()[:1], 1))
    value = difference(p, q)
    names = np.empty(len(in_lang), np.int64)
    names[pc.sort_indices(terms.dictionary).to_numpy()] = np.arange(len(in_lang))
    order = np.lexsort((names[term], -value, row))
    order = order[(p > q)[order]]
    place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    order = order[place < TOP_TERMS]
    rows.append(("term", sources.take(pa.array(row[order])), terms.dictionary.take(pa.array(term[order])), value[order]))
    tables = [pa.table({"source": s, "part": [part] * len(v), "item": item, "value": v}, schema=pa.schema([("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])) for part, s, item, v in rows]
    out = pa.concat_tables(tables)
    return out.add_column(0, "lang", pa.array([groups["lang"][0].as_py()] * len(out), pa.string()))


def divergence(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source apart, largest first.

    Part ``pair`` has every other source of the language, with the difference between
    both vocabularies. Part ``term`` has the ten terms that the source uses most beyond
    its language. Only terms in at least ten documents of a language count. Null texts,
    languages and sources are read as empty strings; a source without terms is compared, too. The only source of a language
    has no pairs. Repeated rows count as often as they occur; an empty table gives an empty result.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(count_terms, COUNTED).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    same_term = Window.partitionBy("lang", "term")
    frequent = (
        counts.withColumn("in_lang", F.sum("documents").over(same_term))
        .withColumn("leads", F.row_number().over(same_term.orderBy("source")) == 1)
        .where(F.col("in_lang") >= MIN_DOCUMENTS)
    )
    terms = saved(frequent.select("lang", "source", "term", "n", "leads"), "terms")
    used = terms.groupBy("lang", "source").agg(F.sum("n").alias("used"), F.count_if("leads").alias("leads"))
    same_lang = Window.partitionBy("lang")
    smoothing = 2 * F.sum("leads").over(same_lang)
    groups = texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0)
    groups = saved(
        groups.select(
            "lang",
            "source",
            (F.col("used") + smoothing).alias("total"),
            (F.sum("used").over(same_lang) + smoothing).alias("lang_total"),
            (F.sum("leads").over(same_lang) * F.count(F.lit(1)).over(same_lang)).alias("counts"),
        ),
        "sources",
    )
    blocks = (groups.agg(F.max("counts")).first()[0] or 0) // BLOCK_COUNTS + 1
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))).groupBy("lang", "block")
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).groupBy("lang", "block")
    priced = dealt.cogroup(everywhere).applyInArrow(price_block, PRICED).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return priced.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of the ``documents`` of a folder."""
    return divergence(documents(spark, folder))


DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), used AS (SELECT doc, lang, source, unnest(terms) AS term FROM texts
), kept AS (SELECT lang, term, count(*) AS n FROM used GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), counted AS (
  SELECT lang, source, term, count(*) AS n FROM used SEMI JOIN kept USING (lang, term) GROUP BY lang, source, term
), sources AS (SELECT DISTINCT lang, source FROM texts
), sizes AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang
), totals AS (SELECT lang, source, sum(n) AS total FROM counted GROUP BY lang, source
), shares AS (
  SELECT lang, source, term, coalesce(c.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 2)) // (coalesce(t.total, 0) + 2 * v)::HUGEINT AS p,
         1 + (1000000000::HUGEINT * (k.n + 2)) // (sizes.total + 2 * v)::HUGEINT AS q
  FROM sources JOIN kept k USING (lang) JOIN sizes USING (lang)
  LEFT JOIN counted c USING (lang, source, term) LEFT JOIN totals t USING (lang, source)
), found AS (
  SELECT lang, a.source, 'pair' AS part, b.source AS item, 0::HUGEINT AS value
  FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
  UNION ALL
  SELECT lang, a.source, 'pair', b.source, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p))
  FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
), ranked AS (
  SELECT lang, source, part, item, sum(value)::BIGINT AS value,
         row_number() OVER (PARTITION BY lang, source, part ORDER BY sum(value) DESC, item)::INT AS rank
  FROM found GROUP BY lang, source, part, item
)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 10
"""
