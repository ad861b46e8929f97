"""The stored monthly tables, kept as Parquet partitioned by (annee, mois).

Writes use dynamic partition overwrite, so a write replaces exactly the
months it holds rows for and leaves the others alone. A missing table reads
as empty. One writer at a time is assumed; a write is atomic per month, not
across months or tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat import schemas
from immostat.session import checkpoint_root


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def stored_columns(spark: SparkSession, root: str, name: str) -> list[str] | None:
    """Column names as stored on disk, or None when the table does not exist."""
    try:
        return spark.read.parquet(table_location(root, name)).columns
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # a table that cannot be read is not a missing one
            raise
        return None


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of a stored table in its declared layout.

    Columns absent from older files read as NULL, which is how a table
    written before the trend columns existed gains them.
    """
    schema = schema or schemas.TABLE_SCHEMAS[name]
    try:
        df = spark.read.schema(schema).parquet(table_location(root, name))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return _empty(spark, schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _by_month(df: DataFrame) -> DataFrame:
    """Rows of a month in one task, so each month is written as one file.

    The explicit partition count keeps adaptive execution from merging the
    months into a single task, which would then write every month in turn.
    """
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    return df.repartition(n, *schemas.PERIOD_COLUMNS)


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Replaces the months present in ``df``; other months stay as they are."""
    schema = schemas.TABLE_SCHEMAS[name]
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    out = _by_month(out)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*schemas.PERIOD_COLUMNS)
        .parquet(table_location(root, name))
    )


def import_table(spark: SparkSession, source_path: str, root: str, name: str, schema: T.StructType | None = None) -> None:
    """Copies a table held as plain Parquet into the partitioned store layout.

    Only the columns of the declared layout that the source has are copied,
    so an older table keeps its older layout.
    """
    schema = schema or schemas.TABLE_SCHEMAS[name]
    src = spark.read.parquet(source_path)
    cols = [f for f in schema.fields if f.name in src.columns]
    out = _by_month(src.select(*[F.col(f.name).cast(f.dataType) for f in cols]))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*schemas.PERIOD_COLUMNS)
        .parquet(table_location(root, name))
    )


def add_missing_columns(spark: SparkSession, root: str, name: str = schemas.MARKET_TABLE) -> list[str]:
    """Brings a stored table up to its declared layout; returns the columns added.

    Missing columns are added as NULL in every row by rewriting the table in
    the full layout. A table that already has them is left untouched, so the
    step is idempotent.
    """
    stored = stored_columns(spark, root, name)
    if stored is None:
        return []
    schema = schemas.TABLE_SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        write_table(materialized(read_table(spark, root, name)), root, name)
    return missing


def materialized(df: DataFrame) -> DataFrame:
    """``df`` saved to the shared checkpoint folder, its lineage cut.

    Used before rewriting months that the rows were computed from, so a
    retried task never reads files the write has already replaced.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
