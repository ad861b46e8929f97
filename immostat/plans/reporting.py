"""Ranking report and trend analysis over the stored monthly tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat import schemas
from immostat.operators import merge, reports, trends
from immostat.sources import curated

log = logging.getLogger(__name__)


@dataclass
class Report:
    """A fixed-width report: title and header lines, then (position, line) rows."""

    header: list[str]
    lines: DataFrame

    def write(self, path: str) -> None:
        """Writes the report as one small text file (header first, then lines in order)."""
        spark = self.lines.sparkSession
        head = spark.createDataFrame(
            [(i - len(self.header), h) for i, h in enumerate(self.header)], "position int, line string"
        )
        full = head.unionByName(self.lines.select("position", "line"))
        full.orderBy("position").select("line").coalesce(1).write.mode("overwrite").text(path)


def ranking_report(spark: SparkSession, root: str, period: tuple[int, int], n_written: int) -> Report:
    """Top twenty stored postal rows of the period by median, as report lines."""
    return ranking_report_of(curated.read_table(spark, root, schemas.POSTAL_TABLE), period, n_written)


def ranking_report_of(postal: DataFrame, period: tuple[int, int], n_written: int) -> Report:
    return Report(reports.ranking_header(period, n_written), reports.ranking_lines(reports.rank_by_median(postal, period)))


def write_monthly_reports(lines: DataFrame, postal: DataFrame, path: str) -> None:
    """Writes the ranking lines of many months as text, one folder and file a month, headings first."""
    months = postal.groupBy("annee", "mois").agg(F.count(F.lit(1)).alias("n"))
    full = reports.monthly_reports(lines, months).repartition("annee", "mois").sortWithinPartitions("annee", "mois", "position")
    full.select("annee", "mois", "line").write.partitionBy("annee", "mois").text(path)


def trend_report(pairs: DataFrame, period: tuple[int, int]) -> Report:
    """The pairs from the largest rise to the largest fall, or a single line where there are none."""
    if pairs.isEmpty():
        return Report([reports.no_reference_line(period)], pairs.sparkSession.createDataFrame([], "position int, line string"))
    return Report(reports.trend_header(period), reports.trend_lines(trends.sort_trend(pairs)))


@dataclass
class TrendResult:
    pairs: DataFrame
    summary: DataFrame
    report: Report


def trend_analysis(spark: SparkSession, root: str, period: tuple[int, int]) -> TrendResult:
    """Compares the period's stored medians with the month before and stores
    the five trend figures on the period's market row.

    The market row is only updated, never inserted, and its ``date_calcul``
    stays. With no pair the five figures are reset to NULL.
    """
    curated.add_missing_columns(spark, root, schemas.MARKET_TABLE)
    postal = curated.read_table(spark, root, schemas.POSTAL_TABLE)
    pairs = curated.materialized(trends.month_over_month(postal, period))
    year, month = period
    summary = trends.trend_summary(pairs).select(
        F.lit(year).cast("int").alias("annee"), F.lit(month).cast("int").alias("mois"), *trends.SUMMARY_COLUMNS
    )
    market = curated.read_table(spark, root, schemas.MARKET_TABLE)
    updated = curated.materialized(merge.apply_trend(merge.touched(market, summary), summary))
    curated.write_table(updated, root, schemas.MARKET_TABLE)
    return TrendResult(pairs, summary, trend_report(pairs, period))


def trend_backfill(spark: SparkSession, root: str) -> None:
    """Recomputes the trend figures of every stored market month in one pass.

    Months without a previous month, or without any non-NULL variation, get
    NULL figures; every other column, ``date_calcul`` included, stays.
    """
    curated.add_missing_columns(spark, root, schemas.MARKET_TABLE)
    postal = curated.read_table(spark, root, schemas.POSTAL_TABLE)
    market = curated.read_table(spark, root, schemas.MARKET_TABLE)
    history = trends.trend_history(postal)
    summary = trends.trend_summary(history, ["annee", "mois"])
    every_month = market.select("annee", "mois").join(summary, ["annee", "mois"], "left")
    updated = curated.materialized(merge.apply_trend(market, every_month))
    curated.write_table(updated, root, schemas.MARKET_TABLE)
