"""URL filter: address rules first, then trust and distrust spread over the links between hosts.

Pages that a rule judges make their hosts seeds. Trust flows from hosts with
allowed pages along their links; distrust flows from hosts with blocked pages
against the links, to the hosts that point at them. A host is blocked when its
distrust is high and above its trust. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.tables import saved
from immostat.session import table_path

DAMPING = 0.85
TOLERANCE = 1e-4
# Distrust of a host all of whose pages are blocked is 1 or more.
BLOCK_FROM = 0.5

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"(?i)\bhref\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host, path, verdict.
EXAMPLE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def host_of(url: str | Column) -> Column:
    """What lies between the first ``://`` and the path, ASCII letters in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) as a table."""
    rows = [F.struct(*[F.lit(x).alias(n) for x, n in zip(r, ("rule_host", "rule_path", "rule_verdict"), strict=True)]) for r in rules]
    empty = "array<struct<rule_host:string,rule_path:string,rule_verdict:string>>"
    return spark.range(1).select(F.inline(F.array(*rows).cast(empty)))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each ``host`` with rules, all that fit it or a domain above it, as ``rules``."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (
        hosts.select("host", F.explode(domains).alias("rule_host"))
        .join(rules, "rule_host")
        .groupBy("host")
        .agg(F.collect_set(F.struct("rule_path", F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict")).alias("rules"))
    )


def best_rule(rules: str, path: str) -> Column:
    """The longest of a host's rules whose path begins the page's path; of two verdicts for one rule, block."""
    fitting = F.filter(rules, lambda r: F.startswith(F.col(path), r["rule_path"]))
    ranked = F.transform(
        fitting,
        lambda r: F.named_struct(
            F.lit("n"), F.length(r["rule"]), F.lit("block"), r["rule_verdict"] == "block", F.lit("rule"), r["rule"], F.lit("verdict"), r["rule_verdict"]
        ),
    )
    return F.array_max(ranked)


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``share``: the part of a host's outgoing links that lead to each other host."""
    links = F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))
    counted = (
        pages.select(host_of("url").alias("source"), F.explode(links).alias("target"))
        .withColumn("target", F.translate("target", UPPER, LOWER))
        .where("source != target and source != ''")
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.join(counted.groupBy("source").agg(F.sum("n").alias("all")), "source").select("source", "target", (F.col("n") / F.col("all")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame, label: str) -> DataFrame:
    """Personalised PageRank of ``host`` from ``seeds`` (host, score) over ``links``.

    Scores are in units of the seeds': a seed keeps at least its own score. Rounds
    go on until no score moves by ``TOLERANCE``; damping makes sure that they end.
    """
    seeds = saved(seeds, label)
    scores = seeds
    while True:
        sent = scores.join(links, F.col("host") == F.col("source")).select(F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        after = saved(seeds.unionByName(sent).groupBy("host").agg(F.sum("score").alias("score")), label)
        moved = after.join(scores.withColumnRenamed("score", "old"), "host", "left").agg(F.max(F.abs(F.col("score") - F.coalesce("old", F.lit(0.0)))))
        scores = after
        if (moved.first()[0] or 0.0) < TOLERANCE:
            return scores


def judged_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, path, rule and verdict of every page.

    The verdict is that of the longest fitting rule, else that of the host. A
    page whose address is null or has no ``://`` has an empty host and path, and
    is allowed unless a rule for the empty host says otherwise. Null page texts
    have no links. Extra columns of ``pages`` are ignored.
    """
    addresses = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    fitting = saved(rules_by_host(addresses.select("host").distinct(), rules), "host-rules")
    ruled = addresses.join(fitting, "host", "left").withColumn("best", best_rule("rules", "path"))
    share = lambda verdict: F.avg(F.when(F.col("best.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = saved(ruled.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "host-seeds")
    links = saved(host_links(pages), "host-links")
    trust = spread(seeds.where("allowed > 0").select("host", F.col("allowed").alias("score")), links, "trust")
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    distrust = spread(seeds.where("blocked > 0").select("host", F.col("blocked").alias("score")), against, "distrust")
    hosts = (
        seeds.select("host")
        .join(trust.withColumnRenamed("score", "trust"), "host", "left")
        .join(distrust.withColumnRenamed("score", "distrust"), "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("host_verdict", F.when((F.col("distrust") >= BLOCK_FROM) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow"))
        .join(fitting, "host", "left")
    )
    return (
        addresses.join(saved(hosts, "host-verdicts"), "host", "left")
        .withColumn("best", best_rule("rules", "path"))
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", "host_verdict").alias("verdict"), "trust", "distrust")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the example rules and the trust in its host."""
    return judged_pages(spark.read.parquet(table_path(folder, "pages")), rule_table(spark, EXAMPLE_RULES))
