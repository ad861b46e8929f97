"""Queries about catalogues, archives and landing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat import config
from immostat.functions import year_from_title
from immostat.plans import landing
from immostat.queries.common import RUN, mutations, read
from immostat.session import scratch_dir
from immostat.sources import archives as arch
from immostat.sources import catalog, raw_zone

log = logging.getLogger(__name__)


def report(names: DataFrame, what: str) -> DataFrame:
    """Writes all ``names`` that are left out to a table, logs how many there are and where they stand, and returns it."""
    path = f"{scratch_dir(names.sparkSession, 'left-out')}/names"
    names.write.parquet(path)
    listed = names.sparkSession.read.parquet(path)
    if n := listed.count():
        log.warning("%d %s; see %s", n, what, path)
    return listed


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable resource of each catalogue with its position; logs datasets without resources."""
    catalogues = read(spark, folder, "resource_catalogues")
    report(catalog.empty_catalogues(catalogues), "dataset(s) without resources")
    return catalog.catalog_scan(catalogues)


CATALOG_SCAN_SQL = """
SELECT dataset, CAST(pos - 1 AS INTEGER) AS pos, r.title AS title, r.url AS url FROM (
  SELECT dataset, unnest(resources) AS r, unnest(generate_series(1, len(resources))) AS pos
  FROM resource_catalogues)
WHERE r.url IS NOT NULL AND r.url <> ''
"""


def catalog_pick(spark: SparkSession, folder: str) -> DataFrame:
    """One source file per catalogue for run year 2025; logs datasets without a usable one."""
    catalogues = read(spark, folder, "resource_catalogues")
    report(catalog.catalogues_without_pick(catalogues, RUN.year), "dataset(s) without a usable resource")
    return catalog.catalog_pick(catalogues, RUN.year)


_TITLE_YEAR_SQL = (
    "CASE WHEN length(regexp_replace(coalesce(title, ''), '[^0-9]', '', 'g')) >= 4 "
    "THEN CAST(right(regexp_replace(coalesce(title, ''), '[^0-9]', '', 'g'), 4) AS INTEGER) ELSE 0 END"
)

CATALOG_PICK_SQL = f"""
WITH c AS (
  SELECT dataset, pos, url, {_TITLE_YEAR_SQL} AS year FROM ({CATALOG_SCAN_SQL})
), k AS (SELECT * FROM c WHERE year >= 2000)
SELECT dataset, arg_max(url, ((year = 2025)::INTEGER, year, pos)) AS url,
       CAST(arg_max(year, ((year = 2025)::INTEGER, year, pos)) AS INTEGER) AS year
FROM k GROUP BY dataset
"""


def year_from_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Year written in every distinct resource title."""
    c = read(spark, folder, "resource_catalogues")
    titles = c.select(F.explode("resources").alias("r")).select(F.col("r.title").alias("title"))
    titles = titles.where(F.col("title").isNotNull()).distinct()
    return titles.select("title", year_from_title("title").alias("year"))


YEAR_FROM_TITLE_SQL = f"""
SELECT title, {_TITLE_YEAR_SQL} AS year FROM (
  SELECT DISTINCT r.title AS title FROM (SELECT unnest(resources) AS r FROM resource_catalogues))
WHERE title IS NOT NULL
"""


def archive_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of every archive's text member; logs archives without one."""
    archives = read(spark, folder, "archives")
    report(arch.archives_without_text(archives), "archive(s) without a text member")
    return arch.archive_lines(archives)


def archive_size_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each archive's text member is large enough to be a sales file."""
    return arch.size_check(arch.text_members(read(spark, folder, "archives")))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields of every archive's text member with their plain column names."""
    return arch.header_fields(arch.header_lines(read(spark, folder, "archives")))


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required analysis columns each archive's header lacks."""
    return arch.required_columns_check(arch.header_lines(read(spark, folder, "archives")))


def land_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Lands every archive into a fresh raw zone and reads the zone back."""
    root = scratch_dir(spark, "archive-zone")
    landing.land_archives(read(spark, folder, "archives"), root, RUN)
    return landing.read_archive_zone(spark, root)


def archive_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: text member, size, data lines, lines a landing writes, rejection reason."""
    return landing.archive_report(read(spark, folder, "archives"), RUN)


def partition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each target department contributes; fails when all are empty."""
    cov = raw_zone.partition_coverage(mutations(spark, folder), config.TARGET_DEPARTMENTS)
    counts = {r["dept"]: r["n_rows"] for r in cov.collect()}
    raw_zone.check_coverage(counts, config.TARGET_DEPARTMENTS)
    return cov


PARTITION_COVERAGE_SQL = """
SELECT t.dept, CAST(count(m.code_departement) AS BIGINT) AS n_rows, count(m.code_departement) > 0 AS present
FROM (VALUES ('75'), ('92')) t(dept) LEFT JOIN mutations m ON m.code_departement = t.dept
GROUP BY t.dept
"""
