"""Reading the text tables and saving intermediate results in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.session import scratch_dir, table_path

# White space that separates words: blank, tab, newline, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = rb"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(table_path(folder, "documents"))


def id_and_text(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``text`` (null read as empty) and the named columns, without any others."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), *others)


def words_of(text: str | Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, SPACES), "")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back.

    What follows no longer depends on recomputing ``df``: a lost executor costs
    only its running tasks, and ids drawn while writing stay as they are.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, key: str, buckets: int, label: str) -> DataFrame:
    """Writes ``df`` as a table of the warehouse, bucketed by ``key``, and reads it back.

    Grouping or joining it by ``key`` then needs no shuffle. Like :func:`saved`,
    it cuts lineage; the warehouse must be shared by all machines.
    """
    name = f"{label}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
