"""Single flat sales compared with others: with the sales around them, and with the flat's own earlier sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immostat.functions import parse_sale_date
from immostat.operators.quantiles import grouped_with_quantiles
from immostat.session import broadcast_if_small

# A unit price is unusual this many interquartile ranges beyond the quartiles.
FENCE = 1.5
FLAT = ("code_postal", "adresse_numero", "adresse_nom_voie", "surface_reelle_bati")


def unusual_sales(clean: DataFrame) -> DataFrame:
    """Cleaned sales whose unit price lies beyond the fences of their postal code, with both bounds.

    The fences come from the exact quartiles of all lines of the code, repeats included.
    Only the thresholds, one row per code, travel to the lines.
    """
    q = grouped_with_quantiles(clean.select("code_postal", "prix_m2"), ["code_postal"], ["prix_m2"], {"q1": 0.25, "q3": 0.75})
    spread = F.col("prix_m2_q3") - F.col("prix_m2_q1")
    fences = q.select("code_postal", (F.col("prix_m2_q1") - FENCE * spread).alias("seuil_bas"), (F.col("prix_m2_q3") + FENCE * spread).alias("seuil_haut"))
    return clean.join(broadcast_if_small(fences), "code_postal").where((F.col("prix_m2") < F.col("seuil_bas")) | (F.col("prix_m2") > F.col("seuil_haut")))


def resale_changes(clean: DataFrame) -> DataFrame:
    """Price change from each sale of a flat to its next one.

    A flat is told by postal code, street number, street and area. Lines without an
    address or a readable date are left out, and so is a date on which a flat has
    several prices. Equal lines are one sale, so repeats change nothing.
    """
    dated = clean.withColumn("date_vente", parse_sale_date("date_mutation"))
    known = dated.where("date_vente is not null and adresse_numero != '' and adresse_nom_voie != ''")
    price = F.col("valeur_fonciere")
    sales = known.groupBy(*FLAT, "date_vente").agg(F.min(price).alias("prix"), F.max(price).alias("_highest")).where("prix = _highest")
    in_turn = Window.partitionBy(*FLAT).orderBy("date_vente")
    pairs = sales.withColumns({"date_precedente": F.lag("date_vente").over(in_turn), "prix_precedent": F.lag("prix").over(in_turn)})
    change = (F.col("prix") - F.col("prix_precedent")) / F.col("prix_precedent") * 100
    return pairs.where("date_precedente is not null").select(*FLAT, "date_precedente", "prix_precedent", "date_vente", "prix", change.alias("variation_pct"))
