"""Month-over-month comparison of stored postal medians.

A period's rows are paired with every row of the calendar month before that
has the same district (the join key), so district 16, with two postal codes
in both months, gives four pairs. Variations use the stored decimals and are
rounded half away from zero on exact cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immostat.config import previous_month
from immostat.functions import mean_of_hundredths, percent_change_hundredths
from immostat.functions.periods import period_index
from immostat.functions.rounding import hundredths_to_decimal

MOM_COLUMNS = ("arrondissement", "prix_m2_median_courant", "prix_m2_median_precedent", "variation_pct")
SUMMARY_COLUMNS = (
    "arrdt_plus_hausse",
    "arrdt_plus_baisse",
    "variation_max_pct",
    "variation_min_pct",
    "tendance_moyenne_pct",
)


def _with_variation(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "variation_pct",
        hundredths_to_decimal(percent_change_hundredths("prix_m2_median_courant", "prix_m2_median_precedent")),
    )


def month_over_month(postal: DataFrame, period: tuple[int, int], join_key: str = "arrondissement") -> DataFrame:
    """Pairs of a period's stored rows with the previous month's rows of the same ``join_key``."""
    year, month = period
    py, pm = previous_month(year, month)
    cur = postal.where((F.col("annee") == year) & (F.col("mois") == month)).select(
        join_key, F.col("prix_m2_median").alias("prix_m2_median_courant")
    )
    prev = postal.where((F.col("annee") == py) & (F.col("mois") == pm)).select(
        join_key, F.col("prix_m2_median").alias("prix_m2_median_precedent")
    )
    pairs = cur.join(prev, join_key, "inner")
    out = _with_variation(pairs)
    return out.select(*MOM_COLUMNS) if join_key == "arrondissement" else out


def trend_history(postal: DataFrame, join_key: str = "arrondissement") -> DataFrame:
    """Month-over-month pairs of every stored month against the month before it.

    One equi-join on (district, month index): a month pairs only with the
    month exactly one before, so gaps in the history give no pairs.
    """
    idx = period_index("annee", "mois")
    cur = postal.select(
        "annee", "mois", join_key, idx.alias("_p"), F.col("prix_m2_median").alias("prix_m2_median_courant")
    )
    prev = postal.select(
        join_key, (idx + F.lit(1)).alias("_p"), F.col("prix_m2_median").alias("prix_m2_median_precedent")
    )
    pairs = cur.join(prev, [join_key, "_p"], "inner").drop("_p")
    out = _with_variation(pairs)
    return out.select("annee", "mois", join_key, *MOM_COLUMNS[1:])


def trend_summary(pairs: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Biggest rise and fall with their districts, and the mean variation.

    NULL variations are ignored; ties go to the lower district. Without keys
    the result is one row, all NULL when there is no variation.
    """
    v = pairs.where(F.col("variation_pct").isNotNull()).withColumn(
        "_h", (F.col("variation_pct") * F.lit(100)).cast("long")
    )
    arr, var = F.col("arrondissement"), F.col("variation_pct")
    agg = v.groupBy(*keys).agg(
        F.min_by(arr, F.struct(-var, arr)).cast("int").alias("arrdt_plus_hausse"),
        F.min_by(arr, F.struct(var, arr)).cast("int").alias("arrdt_plus_baisse"),
        F.max(var).cast("decimal(10,2)").alias("variation_max_pct"),
        F.min(var).cast("decimal(10,2)").alias("variation_min_pct"),
        F.sum("_h").alias("_s"),
        F.count("_h").alias("_n"),
    )
    return agg.select(*keys, *SUMMARY_COLUMNS[:4], mean_of_hundredths("_s", "_n").alias("tendance_moyenne_pct"))


def sort_trend(pairs: DataFrame) -> DataFrame:
    """Pairs from the largest rise to the largest fall, NULL first, with a position."""
    order = [
        F.col("variation_pct").desc_nulls_first(),
        F.col("arrondissement").asc(),
        F.col("prix_m2_median_precedent").asc(),
        F.col("prix_m2_median_courant").asc(),
    ]
    return pairs.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *MOM_COLUMNS)
