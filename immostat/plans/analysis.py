"""The daily analysis: cleaned Paris flat sales to postal and market statistics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from immostat.config import RunParams
from immostat.operators import cleaning, statistics
from immostat.plans.materialize import written

log = logging.getLogger(__name__)


@dataclass
class Analysis:
    """Statistics of one run: postal rows, the market row and line counts."""

    clean: DataFrame
    postal: DataFrame
    market: DataFrame
    rows_in: int
    rows_out: int


def analyse(partition: DataFrame, run: RunParams) -> Analysis:
    """Checks columns, cleans, and computes the run's rounded statistics."""
    clean, rows_in, rows_out = cleaned(partition)
    return Analysis(
        clean,
        statistics.price_statistics_postal(clean, run),
        statistics.price_statistics_market(clean, run),
        rows_in,
        rows_out,
    )


def cleaned(partition: DataFrame) -> tuple[DataFrame, int, int]:
    """The cleaned lines, and how many lines there were before and after.

    Fails if required columns are missing. The cleaned lines are written once
    to the shared checkpoint folder (with the counts observed during that write),
    and every statistic reads them from there instead of re-parsing the partition.
    """
    cleaning.require_columns(partition)
    obs_in, obs_out = Observation("rows_in"), Observation("rows_out")
    raw = partition.observe(obs_in, F.count(F.lit(1)).alias("n"))
    clean = cleaning.clean_sales(raw).observe(obs_out, F.count(F.lit(1)).alias("n"))
    clean = written(clean, "clean-sales")
    rows_in, rows_out = int(obs_in.get["n"]), int(obs_out.get["n"])
    log.info("cleaning kept %d of %d lines", rows_out, rows_in)
    return clean, rows_in, rows_out
