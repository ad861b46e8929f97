"""Rebuilding the stored postal table for every sale month of a file at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.functions import round_measure
from immostat.operators import merge, statistics
from immostat.plans.publishing import upsert_postal


def postal_history_batch(clean: DataFrame) -> DataFrame:
    """Postal statistics per sale month, rounded and in stored types (dated sales only)."""
    s = statistics.postal_stats_by_sale_month(clean).where(
        F.col("annee_mutation").isNotNull() & F.col("mois_mutation").isNotNull()
    )
    rounded = s.select(
        "code_postal",
        "arrondissement",
        F.col("annee_mutation").alias("annee"),
        F.col("mois_mutation").alias("mois"),
        *[round_measure(c).alias(c) for c in ("prix_m2_moyen", "prix_m2_median", "prix_m2_min", "prix_m2_max")],
        "nb_transactions",
        round_measure("surface_moyenne").alias("surface_moyenne"),
    )
    return merge.conform_postal(rounded)


def backfill_postal_history(spark: SparkSession, root: str, clean: DataFrame, run_ts: dt.datetime) -> int:
    """Upserts the statistics of all sale months in one merge; returns the rows submitted."""
    # A projection of saved per-group statistics: cheap to read twice.
    return upsert_postal(spark, root, postal_history_batch(clean), run_ts)
