"""Reply trees as training conversations.

A discussion is a tree of messages, each answering an earlier one. Every way from
the first message to one without a reply is a possible conversation. The best
scored ones are written out as a single text each, with the parts a model should
learn to produce marked.

Ways through the tree are found by repeated self-joins that double their length:
after k rounds each message knows the one 2**k steps above it, so a thread of a
thousand replies takes ten rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immostat.llm.tables import saved

# Control strings of the template. In texts, a backslash after their first character disarms them.
CONTROL = r"(/?s>|/?INST\]|/ROLE\]|ROLE [A-Za-z0-9_.~%-]*\])"
ARMED = re.compile(r"([<\[])(\\*)" + CONTROL)
DISARMED = re.compile(r"([<\[])\\(\\*)" + CONTROL)
ROLE = re.compile(r"\[ROLE ([A-Za-z0-9_.~%-]*)\] ")
FORMATTED = "formatted string, loss_starts array<int>, loss_ends array<int>"


def escaped(text: str) -> str:
    return ARMED.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return DISARMED.sub(r"\1\2\3", text)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The turns (role, text) as one text, and where the assistant's texts start and end in it."""
    parts, at, starts, ends = ["<s>"], 3, [], []
    for role, text in turns:
        text = escaped(text)
        if role == "assistant":
            starts.append(at)
            ends.append(at + len(text))
            part = f"{text}</s>"
        elif role == "user":
            part = f"[INST] {text} [/INST]"
        else:
            part = f"[ROLE {quote(role, safe='')}] {text} [/ROLE]"
        parts.append(part)
        at += len(part)
    return "".join(parts), starts, ends


def parsed(text: str) -> list[tuple[str, str]]:
    """The turns that :func:`formatted` wrote."""
    turns, at = [], 3
    while at < len(text):
        if text.startswith("[INST] ", at):
            role, start, close = "user", at + 7, " [/INST]"
        elif m := ROLE.match(text, at):
            role, start, close = unquote(m[1]), m.end(), " [/ROLE]"
        else:
            role, start, close = "assistant", at, "</s>"
        end = text.index(close, start)
        turns.append((role, unescaped(text[start:end])))
        at = end + len(close)
    return turns


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best ways from a root to a leaf of each tree.

    ``messages`` has ``tree_id``, ``message_id`` and ``parent_id`` (all compared
    within a tree) and ``score``; a branch ranks by its mean score, ties by the
    smaller leaf id. Returns ``tree_id``, ``leaf_id``, ``message_id`` and
    ``above``, the number of replies between the message and the leaf. A message
    whose parent is null or missing is a root. Rows without a tree or message id
    and messages that answer each other in a circle belong to no branch. Rows
    that repeat an id count once, with the smallest parent and score.
    """
    nodes = messages.where("tree_id is not null and message_id is not null").groupBy("tree_id", "message_id").agg(
        F.min(F.struct("parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))).alias("_node")
    )
    nodes = saved(nodes.select("tree_id", "message_id", F.col("_node.parent_id").alias("parent_id"), F.col("_node.score").alias("score")), "messages")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    first = nodes.join(known.withColumn("_known", F.lit(True)), ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("_known"), F.col("parent_id")).alias("up"), F.col("score").alias("total"), F.lit(1).alias("n")
    )
    steps, open_before = [saved(first, "replies")], None
    while (still_open := steps[-1].where("up is not null").count()) and still_open != open_before:
        below, open_before = steps[-1], still_open
        higher = below.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("n").alias("_n"))
        doubled = below.join(higher, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n")
        )
        steps.append(saved(doubled, "replies"))
    leaves = steps[-1].where("up is null").join(nodes.select("tree_id", F.col("parent_id").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    ranking = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("n")), "message_id")
    best = leaves.withColumn("_rank", F.row_number().over(ranking)).where(F.col("_rank") <= branches)
    path = best.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above"))
    for k, step in enumerate(steps[:-1]):
        jump = step.where("up is not null").select("tree_id", "message_id", "up")
        further = path.join(jump, ["tree_id", "message_id"]).select("tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("above") + 2**k).alias("above"))
        path = saved(path.unionByName(further), "branches")
    return path


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation for each of the best branches of every tree.

    ``messages`` also has ``role`` and ``text``; null counts as empty in both.
    Returns ``tree_id``, ``leaf_id``, ``formatted`` and the places of the
    assistant's texts in it, ``loss_starts`` and ``loss_ends``, in characters.
    """
    text = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    texts = messages.groupBy("tree_id", "message_id").agg(F.min(text).alias("turn"))
    turns = (
        best_branches(messages, branches)
        .join(texts, ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("order"), "turn"))).alias("turns"))
        .select("tree_id", "leaf_id", F.col("turns.turn").alias("turns"))
    )
    kinds = ", ".join(f"{x} {turns.schema[x].dataType.simpleString()}" for x in ("tree_id", "leaf_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [formatted([(x["role"], x["text"]) for x in turns]) for turns in batch["turns"].to_pylist()]
            text, starts, ends = zip(*done, strict=True) if done else ((), (), ())
            spans = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["tree_id"], batch["leaf_id"], pa.array(text, pa.string()), pa.array(starts, spans), pa.array(ends, spans)],
                ["tree_id", "leaf_id", "formatted", "loss_starts", "loss_ends"],
            )

    return turns.mapInArrow(write, f"{kinds}, {FORMATTED}")


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations as trees of messages in which each turn answers the one before.

    Turns with equal numbers follow each other by role and text; a turn without
    a number comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), "role", "text"
    ).select("*", F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id"), F.lit(0.0).alias("score"))
