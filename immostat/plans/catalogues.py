"""Landing the yearly file that each catalogue of downloadable files points to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.config import RunParams
from immostat.plans.landing import ARCHIVE_ZONE_COLUMNS, land_archives, read_archive_zone
from immostat.plans.materialize import written
from immostat.session import broadcast_if_small
from immostat.sources.catalog import catalog_pick


@dataclass
class CatalogueLanding:
    """``lines`` (one row per landed line, with ``dataset``, ``url`` and ``year``) and ``left_out`` (``dataset`` and ``reason``)."""

    lines: DataFrame
    left_out: DataFrame


def land_catalogues(catalogues: DataFrame, stored: DataFrame, archives: DataFrame, root: str, run: RunParams) -> CatalogueLanding:
    """Picks a file for each catalogue, finds it in storage and lands its lines in the raw zone.

    ``stored`` tells where files are kept (``url``, ``path``); ``archives`` are rows with
    that ``path``. Archives that nothing points to are not read. Every dataset either
    has lines or is listed once in ``left_out``, a table beside the zone. Fails when no file yields lines.
    """
    spark = catalogues.sparkSession
    picks = catalog_pick(catalogues, run.year)
    found = written(
        catalogues.select("dataset").join(picks, "dataset", "left").join(stored.select("url", "path").dropDuplicates(["url"]), "url", "left"), "picks"
    )
    paths = broadcast_if_small(found.where("path is not null").select("path").distinct())
    landed = land_archives(archives.join(paths, "path", "left_semi"), root, run)
    lines = read_archive_zone(spark, root, landed.landing)
    lines = lines.join(broadcast_if_small(found), "path").select("dataset", "url", "year", *ARCHIVE_ZONE_COLUMNS)
    counts = lines.groupBy("dataset").agg(F.lit(True).alias("has_lines"))
    reason = (
        F.when(F.col("url").isNull(), "no usable resource")
        .when(F.col("path").isNull() | F.col("member_path").isNull(), "no stored file")
        .when(F.col("reason").isNotNull(), F.concat(F.lit("file rejected: "), "reason"))
        .when(F.col("has_lines").isNull(), "no line of a target department")
    )
    outcome = landed.archives.select(F.col("path").alias("member_path"), "reason")
    left_out = found.join(outcome, F.col("path") == F.col("member_path"), "left").join(counts, "dataset", "left")
    report = f"{root.rstrip('/')}/_left_out/landing={landed.landing}"
    left_out.select("dataset", reason.alias("reason")).where("reason is not null").write.parquet(report)
    return CatalogueLanding(lines, spark.read.parquet(report))
