"""Queries about parsing and cleaning sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat import config, schemas
from immostat.functions import (
    district_from_postal,
    extract_postal,
    parse_decimal_comma,
    round_measure,
)
from immostat.operators import cleaning, typed
from immostat.operators.statistics import stamp_period as _stamp_period
from immostat.plans.materialize import written
from immostat.queries.common import (
    CLEAN_SALES_CTE,
    PARIS_CODES_SQL,
    PARSED_CTE,
    RUN,
    analysed_partition,
    district_sql,
    mutations,
    parse_sql,
    postal_sql,
)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned Paris flat sales of the analysed department."""
    return cleaning.clean_sales(analysed_partition(spark, folder))


CLEAN_SALES_SQL = f"WITH {CLEAN_SALES_CTE} SELECT * FROM clean"


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the analysed department's lines that cleaning drops, with the first rule broken, to a quarantine table; returns it."""
    return written(cleaning.cleaning_rejects(analysed_partition(spark, folder)), "quarantine")


CLEANING_REJECTS_SQL = f"""
WITH {PARSED_CTE}
SELECT {', '.join(schemas.RAW_COLUMNS)},
  CASE WHEN type_local IS DISTINCT FROM 'Appartement' THEN 'type_local'
       WHEN nature_mutation IS DISTINCT FROM 'Vente' THEN 'nature_mutation'
       WHEN _area IS NULL OR NOT (_area BETWEEN 9 AND 500) THEN 'surface_reelle_bati'
       WHEN _price IS NULL OR _price <= 10000 THEN 'valeur_fonciere'
       WHEN _code IS NULL OR _code NOT IN ({PARIS_CODES_SQL}) THEN 'code_postal' END AS reason
FROM parsed
WHERE NOT (COALESCE(type_local = 'Appartement', false) AND COALESCE(nature_mutation = 'Vente', false)
  AND COALESCE(_area BETWEEN 9 AND 500, false) AND COALESCE(_price > 10000, false)
  AND COALESCE(_code IN ({PARIS_CODES_SQL}), false))
"""


def cleaning_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the analysed department per month of sale and cleaning outcome."""
    return cleaning.reason_counts(analysed_partition(spark, folder))


CLEANING_REASON_COUNTS_SQL = f"""
WITH {PARSED_CTE}
SELECT CAST(year(_d) AS INTEGER) AS annee_mutation, CAST(month(_d) AS INTEGER) AS mois_mutation, reason, count(*) AS n
FROM (
  SELECT CASE WHEN regexp_full_match(date_mutation, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
              THEN try_strptime(date_mutation, '%d/%m/%Y') END AS _d,
    CASE WHEN type_local IS DISTINCT FROM 'Appartement' THEN 'type_local'
         WHEN nature_mutation IS DISTINCT FROM 'Vente' THEN 'nature_mutation'
         WHEN _area IS NULL OR NOT (_area BETWEEN 9 AND 500) THEN 'surface_reelle_bati'
         WHEN _price IS NULL OR _price <= 10000 THEN 'valeur_fonciere'
         WHEN _code IS NULL OR _code NOT IN ({PARIS_CODES_SQL}) THEN 'code_postal' END AS reason
  FROM parsed)
GROUP BY 1, 2, 3
"""


def filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read and kept by cleaning the analysed department."""
    return cleaning.filter_counts(analysed_partition(spark, folder))


FILTER_COUNTS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT (SELECT count(*) FROM mutations WHERE code_departement = '75') AS rows_in,
       (SELECT count(*) FROM clean) AS rows_out
"""


def filter_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of departments 75 and 92, by exact code."""
    return cleaning.filter_departments(mutations(spark, folder), config.TARGET_DEPARTMENTS)


FILTER_DEPARTMENTS_SQL = (
    f"SELECT {', '.join(schemas.RAW_COLUMNS)} FROM mutations WHERE code_departement IN ('75', '92')"
)


def filter_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Flats only, by exact label."""
    return mutations(spark, folder).where(cleaning.is_flat("type_local"))


FILTER_PROPERTY_TYPE_SQL = f"SELECT {', '.join(schemas.RAW_COLUMNS)} FROM mutations WHERE type_local = 'Appartement'"


def filter_sale_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary sales only, by exact transaction kind."""
    return mutations(spark, folder).where(cleaning.is_sale("nature_mutation"))


FILTER_SALE_KIND_SQL = f"SELECT {', '.join(schemas.RAW_COLUMNS)} FROM mutations WHERE nature_mutation = 'Vente'"


def filter_area(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with 9 <= built area <= 500."""
    area = parse_decimal_comma("surface_reelle_bati")
    m = mutations(spark, folder).select("code_postal", "type_local", "surface_reelle_bati", area.alias("area"))
    return m.where(cleaning.area_in_bounds(F.col("area")))


FILTER_AREA_SQL = f"""
SELECT code_postal, type_local, surface_reelle_bati, area FROM (
  SELECT *, {parse_sql('surface_reelle_bati')} AS area FROM mutations) WHERE area BETWEEN 9 AND 500
"""


def filter_price(spark: SparkSession, folder: str) -> DataFrame:
    """Lines priced strictly above 10,000."""
    price = parse_decimal_comma("valeur_fonciere")
    m = mutations(spark, folder).select("code_postal", "valeur_fonciere", price.alias("price"))
    return m.where(cleaning.price_above_floor(F.col("price")))


FILTER_PRICE_SQL = f"""
SELECT code_postal, valeur_fonciere, price FROM (
  SELECT *, {parse_sql('valeur_fonciere')} AS price FROM mutations) WHERE price > 10000
"""


def filter_postal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose repaired postal code is a Paris code."""
    m = mutations(spark, folder).select("code_postal", extract_postal("code_postal").alias("code"), "code_departement")
    return m.where(cleaning.is_paris_code(F.col("code")))


FILTER_POSTAL_SQL = f"""
SELECT code_postal, code, code_departement FROM (
  SELECT *, {postal_sql('code_postal')} AS code FROM mutations) WHERE code IN ({PARIS_CODES_SQL})
"""


def unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price per m2 of every line whose price and area parse."""
    return cleaning.unit_price(mutations(spark, folder))


UNIT_PRICE_SQL = f"""
SELECT valeur_fonciere, surface_reelle_bati, CASE WHEN a <> 0 THEN p / a END AS prix_m2 FROM (
  SELECT *, {parse_sql('valeur_fonciere')} AS p, {parse_sql('surface_reelle_bati')} AS a FROM mutations)
WHERE p IS NOT NULL AND a IS NOT NULL
"""


def parse_decimal_comma_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct price or area text with the number it reads as."""
    m = mutations(spark, folder)
    texts = m.select(F.col("valeur_fonciere").alias("text")).union(m.select(F.col("surface_reelle_bati").alias("text")))
    texts = texts.where(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_decimal_comma("text").alias("value"))


PARSE_DECIMAL_COMMA_SQL = f"""
SELECT text, {parse_sql('text')} AS value FROM (
  SELECT valeur_fonciere AS text FROM mutations UNION SELECT surface_reelle_bati FROM mutations) WHERE text IS NOT NULL
"""


def extract_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct postal code text with its repaired five-digit code."""
    m = mutations(spark, folder).select("code_postal").where(F.col("code_postal").isNotNull()).distinct()
    return m.select("code_postal", extract_postal("code_postal").alias("code"))


EXTRACT_POSTAL_SQL = f"""
SELECT code_postal, {postal_sql('code_postal')} AS code FROM (SELECT DISTINCT code_postal FROM mutations)
WHERE code_postal IS NOT NULL
"""


def district_from_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct repaired code with its district number."""
    codes = mutations(spark, folder).select(extract_postal("code_postal").alias("code"))
    codes = codes.where(F.col("code").isNotNull()).distinct()
    return codes.select("code", district_from_postal("code").alias("arrondissement"))


DISTRICT_FROM_POSTAL_SQL = f"""
SELECT code, {district_sql('code')} AS arrondissement FROM (
  SELECT DISTINCT {postal_sql('code_postal')} AS code FROM mutations) WHERE code IS NOT NULL
"""


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Unit prices with their stored two-decimal, half-to-even rounding."""
    u = cleaning.unit_price(mutations(spark, folder)).where(F.col("prix_m2").isNotNull())
    return u.select("prix_m2", round_measure("prix_m2").alias("rounded"))


ROUND_MEASURE_SQL = f"""
SELECT prix_m2, round_even(prix_m2 * 100, 0) / 100 AS rounded FROM (
  SELECT CASE WHEN a <> 0 THEN p / a END AS prix_m2 FROM (
    SELECT {parse_sql('valeur_fonciere')} AS p, {parse_sql('surface_reelle_bati')} AS a FROM mutations)
  WHERE p IS NOT NULL AND a IS NOT NULL) WHERE prix_m2 IS NOT NULL
"""


def stamp_period(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales labelled with the run month (5 January 2026), not the sale month."""
    run = type(RUN).of("2026-01-05")
    c = cleaning.clean_sales(analysed_partition(spark, folder))
    return _stamp_period(c, run).select("code_postal", "prix_m2", "annee", "mois")


STAMP_PERIOD_SQL = f"WITH {CLEAN_SALES_CTE} SELECT code_postal, prix_m2, 2026 AS annee, 1 AS mois FROM clean"


def typed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every line as a typed sale row with unit price and sale month (no filtering)."""
    return typed.typed_sales(mutations(spark, folder), RUN.run_ts)
