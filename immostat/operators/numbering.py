"""Numbering the rows of a table in a global order without sorting them in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.plans.materialize import written


def numbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """Adds ``name``: the position of each row from 1 in ascending order of ``key``.

    Rows are dealt out by ranges of the key and sorted within them. A row's position is
    that in its range plus the number of rows in the ranges before, one figure for each.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.repartitionByRange(tasks, key).sortWithinPartitions(key)
    # The lower 33 bits of the id count the rows of a partition.
    placed = written(ranges.withColumns({"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1}), "numbered")
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).orderBy("_range").collect()
    before = accumulate([0] + [r["n"] for r in sizes])
    offsets = df.sparkSession.createDataFrame([(r["_range"], n) for r, n in zip(sizes, before, strict=False)], "_range int, _before long")
    return placed.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_place") + F.col("_before")).select(*df.columns, name)
