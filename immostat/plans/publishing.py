"""Publishing statistics into the stored monthly tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from immostat import schemas
from immostat.config import RunParams
from immostat.operators import merge
from immostat.sources import curated

log = logging.getLogger(__name__)


def upsert_postal(spark: SparkSession, root: str, batch: DataFrame, run_ts) -> int:
    """Merges conformed postal rows into the stored table; returns the rows submitted."""
    n = merge.check_batch_keys(batch, schemas.POSTAL_KEY)
    log.info("%d postal row(s) submitted", n)
    target = curated.read_table(spark, root, schemas.POSTAL_TABLE)
    merged = merge.merge_postal(merge.touched(target, batch), batch, run_ts)
    merged = curated.materialized(merged)
    curated.write_table(merged, root, schemas.POSTAL_TABLE)
    return n


def upsert_market(spark: SparkSession, root: str, batch: DataFrame, run_ts) -> int:
    """Merges conformed market rows, keeping stored trend columns; returns the rows submitted."""
    n = merge.check_batch_keys(batch, schemas.MARKET_KEY)
    curated.add_missing_columns(spark, root, schemas.MARKET_TABLE)
    target = curated.read_table(spark, root, schemas.MARKET_TABLE)
    merged = merge.merge_market(merge.touched(target, batch), batch, run_ts)
    merged = curated.materialized(merged)
    curated.write_table(merged, root, schemas.MARKET_TABLE)
    return n


def publish(spark: SparkSession, root: str, postal: DataFrame, market: DataFrame, run: RunParams) -> int:
    """Stores a run's postal and market statistics; returns the rows submitted.

    Batches are cast to stored types first (a value too large for
    DECIMAL(10,2) fails the job), keys are checked, and each table is merged
    by key: measures replaced, nothing deleted, audit time = ``run.run_ts``.
    """
    # Both batches are projections of saved per-group statistics: cheap to
    # read twice (key check, then merge), so they are not saved again.
    postal_batch = merge.conform_postal(postal)
    market_batch = merge.conform_market(market)
    n = upsert_postal(spark, root, postal_batch, run.run_ts)
    n += upsert_market(spark, root, market_batch, run.run_ts)
    log.info("%d row(s) submitted", n)
    return n
