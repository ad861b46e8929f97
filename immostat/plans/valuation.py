"""Automatic valuation of flats from earlier sales.

A flat's price per square metre is taken as the general level times one factor each
for its postal code, its number of rooms and the time of sale. Each factor is an exact median
of what the ones before it leave unexplained, so typing errors in single prices
do not move it and no group is too large for it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.functions import parse_integer, parse_sale_date
from immostat.operators.quantiles import grouped_with_medians
from immostat.plans.materialize import written
from immostat.session import broadcast_if_small

# Groups with fewer sales have no factor of their own.
MIN_SALES = 30


class NoEarlierSalesError(ValueError):
    """There is no sale to learn from."""


def _features() -> dict[str, Column]:
    rooms = parse_integer("nombre_pieces_principales")
    return {"_code": F.col("code_postal"), "_rooms": F.when(rooms > 0, F.least(rooms, F.lit(8)))}


@dataclass
class Valuation:
    """The general level of prices per square metre, at the end of the time learned from, and the factors by feature."""

    level: float
    factors: dict[str, DataFrame]

    def estimated(self, flats: DataFrame) -> DataFrame:
        """``flats`` with ``prix_estime``; a feature that was never seen, or too rarely, has the factor 1."""
        out = flats.withColumns(_features()).withColumn("prix_estime", F.col("surface_reelle_bati") * self.level)
        for name, factor in self.factors.items():
            out = out.join(broadcast_if_small(factor), name, "left")
            out = out.withColumn("prix_estime", F.col("prix_estime") * F.coalesce("_factor", F.lit(1.0))).drop("_factor")
        return out.select(*flats.columns, "prix_estime")


def learned(sales: DataFrame, min_sales: int = MIN_SALES) -> Valuation:
    """Learns from cleaned sales with a ``sale_date``; fails when there is none."""
    rest = written(sales.withColumns(_features()).select("_code", "_rooms", F.year("sale_date").alias("_year"), F.col("prix_m2").alias("_rest")), "valuation")

    def medians(*keys: str) -> DataFrame:
        return grouped_with_medians(rest.select(*keys, "_rest"), keys, ["_rest"], [F.count(F.lit(1)).alias("n")])

    overall = medians().first()
    if not overall["n"]:
        raise NoEarlierSalesError("no earlier sale to learn a valuation from")
    level, factors = overall["_rest_median"], {}
    rest = rest.withColumn("_rest", F.col("_rest") / level)
    for name in ("_code", "_rooms", "_year"):
        factor = medians(name).where((F.col("n") >= min_sales) & F.col(name).isNotNull()).select(name, F.col("_rest_median").alias("_factor"))
        factors[name] = factor
        rest = rest.join(broadcast_if_small(factor), name, "left").withColumn("_rest", F.col("_rest") / F.coalesce("_factor", F.lit(1.0))).drop("_factor")
    latest = factors.pop("_year").orderBy(F.desc("_year")).first()
    return Valuation(level * (latest["_factor"] if latest else 1.0), factors)


def value_later_sales(clean: DataFrame, start: dt.date) -> DataFrame:
    """Cleaned sales from ``start`` on with the price that all earlier sales suggest; undated ones are left out."""
    dated = clean.withColumn("sale_date", parse_sale_date("date_mutation"))
    return learned(dated.where(F.col("sale_date") < F.lit(start))).estimated(dated.where(F.col("sale_date") >= F.lit(start)))
