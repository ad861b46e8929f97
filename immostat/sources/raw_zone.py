"""The raw zone: sale lines partitioned by run year and department.

Stored as Parquet with every source column as text, under
``annee=YYYY/dept=XX``. Parquet keeps the text exact while giving the
analysis column pruning and partition pruning; empty fields are stored as
NULL, as a delimited file would read them. Department codes stay text, so
'01' is never read back as 1.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat import config, schemas
from immostat.sources.delimited import as_text

log = logging.getLogger(__name__)


class NothingLandedError(RuntimeError):
    """No target department had any line."""


def zone_rows(lines: DataFrame, year: int, columns: tuple[str, ...] = schemas.RAW_COLUMNS) -> DataFrame:
    """Lines in raw-zone layout: the source columns as text plus annee and dept."""
    text = as_text(lines, columns)
    return text.withColumns(
        {"annee": F.lit(year).cast("int"), "dept": F.col(config.DEPARTMENT_COLUMN)}
    )


def write_partitioned(rows: DataFrame, root: str, *further: str) -> None:
    """Writes raw-zone rows; only the (annee, dept, further columns) partitions present are replaced."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("annee", "dept", *further)
        .parquet(root)
    )


def zone_schema(columns: tuple[str, ...] = schemas.RAW_COLUMNS) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField("annee", T.IntegerType()), T.StructField("dept", T.StringType())]
    )


def read_zone(spark: SparkSession, root: str, columns: tuple[str, ...] = schemas.RAW_COLUMNS) -> DataFrame:
    """The whole raw zone, partition columns typed by the declared layout."""
    return spark.read.schema(zone_schema(columns)).parquet(root)


def partition_coverage(lines: DataFrame, departments: tuple[str, ...] = config.TARGET_DEPARTMENTS) -> DataFrame:
    """Lines per target department (exact code match), including targets with none."""
    spark = lines.sparkSession
    targets = spark.createDataFrame([(d,) for d in departments], "dept string")
    counts = (
        lines.where(F.col(config.DEPARTMENT_COLUMN).isin(*departments))
        .groupBy(F.col(config.DEPARTMENT_COLUMN).alias("dept"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    out = targets.join(counts, "dept", "left").select(
        "dept", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )
    return out.withColumn("present", F.col("n_rows") > 0)


def check_coverage(counts: dict[str, int], departments: tuple[str, ...]) -> list[str]:
    """Warns for each empty target; fails when all are empty. Returns those with lines, in target order."""
    written = [d for d in departments if counts.get(d, 0) > 0]
    for d in departments:
        if counts.get(d, 0) == 0:
            log.warning("department %s has no lines; its partition is left as it was", d)
    if not written:
        raise NothingLandedError(f"no line for any target department {departments}")
    return written


def choose_department(written: list[str], preferred: str = config.ANALYSED_DEPARTMENT) -> str:
    """The department to analyse: the preferred one, or the first written by this run."""
    if preferred in written:
        return preferred
    if not written:
        raise NothingLandedError("this run wrote no partition")
    return written[0]


def scan_partition(
    spark: SparkSession,
    root: str,
    year: int,
    written: list[str],
    columns: tuple[str, ...] | None = schemas.RAW_COLUMNS,
    preferred: str = config.ANALYSED_DEPARTMENT,
) -> DataFrame:
    """Lines of the analysed partition; only partitions written by this run are chosen.

    With ``columns`` the zone is read in that layout (absent columns NULL)
    and the partition is chosen by pruning. With ``columns=None`` the
    partition folder is read with the columns its files actually hold, so a
    later check can tell which source columns were missing.
    """
    dept = choose_department(written, preferred)
    if columns is None:
        return spark.read.parquet(f"{root.rstrip('/')}/annee={year}/dept={dept}")
    zone = read_zone(spark, root, columns)
    return zone.where((F.col("annee") == year) & (F.col("dept") == dept)).select(*columns)
