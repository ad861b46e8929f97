"""Queries that judge single sales, and prices beyond Paris flats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.operators import cleaning, sales, statistics
from immostat.plans.valuation import value_later_sales
from immostat.queries.common import CLEAN_SALES_CTE, PARIS_CODES_SQL, PARSED_CTE, analysed_partition, mutations, parse_sql
from immostat.queries.statistics import SALE_MONTH_SQL

VALUED_FROM = dt.date(2025, 1, 1)
ADDRESS = ("adresse_numero", "adresse_nom_voie")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(analysed_partition(spark, folder), *ADDRESS)


def unusual_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Flat sales far outside the usual unit prices of their postal code, to check for typing errors."""
    return sales.unusual_sales(_clean(spark, folder)).select(
        "date_mutation", *ADDRESS, "code_postal", "valeur_fonciere", "surface_reelle_bati", "prix_m2", "seuil_bas", "seuil_haut"
    )


# Clean sales with their address.
_ADDRESSED_CTE = PARSED_CTE + f""", clean AS (
  SELECT date_mutation, adresse_numero, adresse_nom_voie, _code AS code_postal, _price AS valeur_fonciere,
         _area AS surface_reelle_bati, _price / _area AS prix_m2
  FROM parsed
  WHERE type_local = 'Appartement' AND nature_mutation = 'Vente' AND _area BETWEEN 9 AND 500
    AND _price > 10000 AND _code IN ({PARIS_CODES_SQL})
)"""

UNUSUAL_SALES_SQL = f"""
WITH {_ADDRESSED_CTE}, q AS (
  SELECT code_postal, quantile_cont(prix_m2, 0.25) AS q1, quantile_cont(prix_m2, 0.75) AS q3 FROM clean GROUP BY code_postal
), f AS (SELECT code_postal, q1 - 1.5 * (q3 - q1) AS seuil_bas, q3 + 1.5 * (q3 - q1) AS seuil_haut FROM q)
SELECT date_mutation, adresse_numero, adresse_nom_voie, code_postal, valeur_fonciere, surface_reelle_bati, prix_m2, seuil_bas, seuil_haut
FROM clean JOIN f USING (code_postal) WHERE prix_m2 < seuil_bas OR prix_m2 > seuil_haut
"""


def resale_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Price change between successive sales of the same flat."""
    return sales.resale_changes(_clean(spark, folder))


RESALE_CHANGES_SQL = f"""
WITH {_ADDRESSED_CTE}, s AS (
  SELECT code_postal, adresse_numero, adresse_nom_voie, surface_reelle_bati, CAST({SALE_MONTH_SQL} AS DATE) AS date_vente,
         min(valeur_fonciere) AS prix
  FROM clean WHERE adresse_numero <> '' AND adresse_nom_voie <> '' AND {SALE_MONTH_SQL} IS NOT NULL
  GROUP BY ALL HAVING min(valeur_fonciere) = max(valeur_fonciere)
), p AS (
  SELECT *, lag(date_vente) OVER w AS date_precedente, lag(prix) OVER w AS prix_precedent FROM s
  WINDOW w AS (PARTITION BY code_postal, adresse_numero, adresse_nom_voie, surface_reelle_bati ORDER BY date_vente)
)
SELECT code_postal, adresse_numero, adresse_nom_voie, surface_reelle_bati, date_precedente, prix_precedent, date_vente, prix,
       (prix - prix_precedent) / prix_precedent * 100 AS variation_pct
FROM p WHERE date_precedente IS NOT NULL
"""


def flat_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Price estimate of every Paris flat sold since 2025, learned from earlier sales only."""
    return value_later_sales(cleaning.clean_sales(analysed_partition(spark, folder)), VALUED_FROM).select(
        "date_mutation", "code_postal", "surface_reelle_bati", "nombre_pieces_principales", "valeur_fonciere", "prix_estime"
    )


def national_price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly unit prices of flats and houses per commune, department and for the whole country."""
    return statistics.national_price_statistics(mutations(spark, folder))


NATIONAL_PRICE_STATISTICS_SQL = f"""
WITH p AS (
  SELECT *, {parse_sql('valeur_fonciere')} AS _price, {parse_sql('surface_reelle_bati')} AS _area,
         CASE WHEN regexp_full_match(code_departement, '[0-9]') THEN '0' || code_departement ELSE code_departement END AS dept,
         CAST(year({SALE_MONTH_SQL}) AS INTEGER) AS annee_mutation
  FROM mutations WHERE nature_mutation = 'Vente' AND type_local IN ('Appartement', 'Maison')
), s AS (SELECT *, _price / _area AS prix_m2 FROM p WHERE _area BETWEEN 9 AND 500 AND _price > 10000
), levels AS (
  SELECT 'commune' AS niveau, dept, code_commune, type_local, annee_mutation, prix_m2 FROM s
  UNION ALL SELECT 'departement', dept, NULL, type_local, annee_mutation, prix_m2 FROM s
  UNION ALL SELECT 'pays', NULL, NULL, type_local, annee_mutation, prix_m2 FROM s
)
SELECT niveau, dept AS code_departement, code_commune, type_local, annee_mutation, count(*) AS nb_transactions,
       (quantile_disc(prix_m2, 0.5) - quantile_disc(-prix_m2, 0.5)) / 2.0 AS prix_m2_median, avg(prix_m2) AS prix_m2_moyen
FROM levels GROUP BY ALL
"""
