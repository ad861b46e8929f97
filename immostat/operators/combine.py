"""Combining per-group result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Side by side columns of two one-row tables, without a join.

    Each row is padded with NULLs for the other's columns, the two are
    stacked, and one global aggregate keeps the non-NULL value of each
    column. A side with no row leaves its columns NULL.
    """
    lcols, rcols = left.columns, [c for c in right.columns if c not in left.columns]
    lt = {f.name: f.dataType for f in left.schema.fields}
    rt = {f.name: f.dataType for f in right.schema.fields}
    a = left.select(*lcols, *[F.lit(None).cast(rt[c]).alias(c) for c in rcols])
    b = right.select(*[F.lit(None).cast(lt[c]).alias(c) for c in lcols], *rcols)
    both = a.unionByName(b)
    return both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in lcols + rcols])
