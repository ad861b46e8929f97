"""Writing intermediate results to the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from immostat.session import checkpoint_root


def written(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet under the checkpoint root and reads it back.

    Cuts lineage like ``checkpoint()`` but runs as an ordinary write action,
    so observed metrics attached to ``df`` are collected, and a lost executor
    costs nothing: the files sit in shared storage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)
