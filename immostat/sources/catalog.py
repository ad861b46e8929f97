"""Catalogues of downloadable yearly files: listing and choosing one per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat import config
from immostat.functions import year_from_title


def catalog_scan(catalogues: DataFrame) -> DataFrame:
    """(dataset, pos, title, url) for each resource with a non-empty URL.

    ``pos`` is the 0-based position in the original list, skipped entries counted.
    """
    exploded = catalogues.select("dataset", F.posexplode("resources").alias("pos", "r"))
    return exploded.where(F.col("r.url").isNotNull() & (F.col("r.url") != "")).select(
        "dataset", F.col("pos").cast("int").alias("pos"), F.col("r.title").alias("title"), F.col("r.url").alias("url")
    )


def empty_catalogues(catalogues: DataFrame) -> DataFrame:
    """Datasets whose resource list is empty or NULL."""
    return catalogues.where(F.coalesce(F.size("resources"), F.lit(-1)) <= 0).select("dataset")


def catalog_pick(catalogues: DataFrame, run_year: int, min_year: int = config.MIN_CATALOG_YEAR) -> DataFrame:
    """One (dataset, url, year) per dataset with a candidate.

    The run year's file if listed, else the latest year (even a future one);
    among files of the chosen year the last in list order wins.
    """
    cand = catalog_scan(catalogues).withColumn("year", year_from_title("title")).where(F.col("year") >= min_year)
    order = F.struct((F.col("year") == F.lit(run_year)).alias("is_run_year"), F.col("year"), F.col("pos"))
    best = cand.groupBy("dataset").agg(F.max_by(F.struct("url", "year"), order).alias("_b"))
    return best.select("dataset", F.col("_b.url").alias("url"), F.col("_b.year").cast("int").alias("year"))


def catalogues_without_pick(catalogues: DataFrame, run_year: int) -> DataFrame:
    """Datasets that have no usable yearly file."""
    return catalogues.select("dataset").join(catalog_pick(catalogues, run_year), "dataset", "left_anti")
