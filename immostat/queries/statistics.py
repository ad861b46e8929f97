"""Queries computing price statistics from cleaned sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostat.functions import parse_decimal_comma
from immostat.operators import cleaning, merge, statistics
from immostat.operators.quantiles import approx_quartiles, grouped_with_medians
from immostat.plans.analysis import cleaned
from immostat.queries.common import (
    CLEAN_SALES_CTE,
    RUN,
    analysed_partition,
    median_sql,
    mutations,
    parse_sql,
    round2_sql,
)


def _clean(spark: SparkSession, folder: str, dept: str = "75") -> DataFrame:
    return cleaning.clean_sales(analysed_partition(spark, folder, dept))


def postal_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded statistics per postal code and district."""
    return statistics.postal_stats(_clean(spark, folder))


POSTAL_STATS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT code_postal, arrondissement, avg(prix_m2) AS prix_m2_moyen, {median_sql('prix_m2')} AS prix_m2_median,
       min(prix_m2) AS prix_m2_min, max(prix_m2) AS prix_m2_max, count(*) AS nb_transactions,
       avg(surface_reelle_bati) AS surface_moyenne
FROM clean GROUP BY code_postal, arrondissement
"""


def exact_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median price per department code as written, over every parseable line."""
    m = mutations(spark, folder).select("code_departement", parse_decimal_comma("valeur_fonciere").alias("price"))
    priced = m.where(F.col("price").isNotNull())
    # Two columns of the whole table: re-reading them is cheaper than caching them.
    med = grouped_with_medians(
        priced, ["code_departement"], ["price"], [F.count(F.lit(1)).alias("n")], cache_input=False
    )
    return med.select("code_departement", "n", F.col("price_median").alias("median"))


EXACT_MEDIAN_SQL = f"""
SELECT code_departement, count(p) AS n, {median_sql('p')} AS median FROM (
  SELECT code_departement, {parse_sql('valeur_fonciere')} AS p FROM mutations)
WHERE p IS NOT NULL GROUP BY code_departement
"""


def district_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean unit price and line count per district (75016 and 75116 pooled)."""
    return statistics.district_mean(_clean(spark, folder))


DISTRICT_MEAN_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT arrondissement, avg(prix_m2) AS prix_m2_moyen, count(*) AS n FROM clean GROUP BY arrondissement
"""


def district_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Dearest and cheapest district by mean unit price."""
    return statistics.district_extremes(statistics.district_mean(_clean(spark, folder)))


DISTRICT_EXTREMES_SQL = f"""
WITH {CLEAN_SALES_CTE}, m AS (SELECT arrondissement, avg(prix_m2) AS mu FROM clean GROUP BY arrondissement)
SELECT (SELECT arrondissement FROM m ORDER BY mu DESC, arrondissement LIMIT 1) AS arrdt_plus_cher,
       (SELECT arrondissement FROM m ORDER BY mu ASC, arrondissement LIMIT 1) AS arrdt_moins_cher
"""


def market_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded market-wide summary of cleaned Paris flat sales."""
    return statistics.market_stats(_clean(spark, folder))


MARKET_STATS_SQL = f"""
WITH {CLEAN_SALES_CTE}, m AS (SELECT arrondissement, avg(prix_m2) AS mu FROM clean GROUP BY arrondissement)
SELECT count(*) AS nb_transactions_total, {median_sql('prix_m2')} AS prix_m2_median_paris,
       avg(prix_m2) AS prix_m2_moyen_paris, {median_sql('surface_reelle_bati')} AS surface_mediane,
       (SELECT arrondissement FROM m ORDER BY mu DESC, arrondissement LIMIT 1) AS arrdt_plus_cher,
       (SELECT arrondissement FROM m ORDER BY mu ASC, arrondissement LIMIT 1) AS arrdt_moins_cher
FROM clean
"""


def price_statistics_postal(spark: SparkSession, folder: str) -> DataFrame:
    """Postal statistics of the run month as the daily analysis returns them (rounded).

    Fails if required columns are missing, and logs how many lines cleaning kept.
    """
    clean, _, _ = cleaned(analysed_partition(spark, folder))
    return statistics.price_statistics_postal(clean, RUN)


PRICE_STATISTICS_POSTAL_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT code_postal, arrondissement, 2025 AS annee, 11 AS mois,
       {round2_sql('avg(prix_m2)')} AS prix_m2_moyen, {round2_sql(median_sql('prix_m2'))} AS prix_m2_median,
       {round2_sql('min(prix_m2)')} AS prix_m2_min, {round2_sql('max(prix_m2)')} AS prix_m2_max,
       count(*) AS nb_transactions, {round2_sql('avg(surface_reelle_bati)')} AS surface_moyenne
FROM clean GROUP BY code_postal, arrondissement
"""


def price_statistics_market(spark: SparkSession, folder: str) -> DataFrame:
    """The run month's market summary, rounded."""
    return statistics.price_statistics_market(_clean(spark, folder), RUN)


PRICE_STATISTICS_MARKET_SQL = f"""
WITH {CLEAN_SALES_CTE}, m AS (SELECT arrondissement, avg(prix_m2) AS mu FROM clean GROUP BY arrondissement)
SELECT 2025 AS annee, 11 AS mois, count(*) AS nb_transactions_total,
       {round2_sql(median_sql('prix_m2'))} AS prix_m2_median_paris, {round2_sql('avg(prix_m2)')} AS prix_m2_moyen_paris,
       (SELECT arrondissement FROM m ORDER BY mu DESC, arrondissement LIMIT 1) AS arrdt_plus_cher,
       (SELECT arrondissement FROM m ORDER BY mu ASC, arrondissement LIMIT 1) AS arrdt_moins_cher,
       {round2_sql(median_sql('surface_reelle_bati'))} AS surface_mediane
FROM clean
"""


def sort_postal_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Postal statistics in report order (district, then postal code) with a position."""
    s = statistics.price_statistics_postal(_clean(spark, folder), RUN)
    pos = F.row_number().over(Window.orderBy("arrondissement", "code_postal")).cast("int")
    return s.select(pos.alias("position"), "code_postal", "arrondissement", "prix_m2_median")


SORT_POSTAL_STATS_SQL = f"""
WITH {CLEAN_SALES_CTE}, s AS (
  SELECT code_postal, arrondissement, {round2_sql(median_sql('prix_m2'))} AS prix_m2_median
  FROM clean GROUP BY code_postal, arrondissement)
SELECT CAST(row_number() OVER (ORDER BY arrondissement, code_postal) AS INTEGER) AS position,
       code_postal, arrondissement, prix_m2_median FROM s
"""


def district_price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded statistics per district, its postal codes pooled."""
    return statistics.district_price_statistics(_clean(spark, folder))


DISTRICT_PRICE_STATISTICS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT arrondissement, avg(prix_m2) AS prix_m2_moyen, {median_sql('prix_m2')} AS prix_m2_median,
       min(prix_m2) AS prix_m2_min, max(prix_m2) AS prix_m2_max, count(*) AS nb_transactions,
       avg(surface_reelle_bati) AS surface_moyenne
FROM clean GROUP BY arrondissement
"""

SALE_MONTH_SQL = (
    "CASE WHEN regexp_full_match(date_mutation, '\\d{1,2}/\\d{1,2}/\\d{4}') "
    "THEN try_strptime(date_mutation, '%d/%m/%Y') END"
)


def postal_stats_by_sale_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded postal statistics per month of sale over the whole file."""
    return statistics.postal_stats_by_sale_month(_clean(spark, folder))


POSTAL_STATS_BY_SALE_MONTH_SQL = f"""
WITH {CLEAN_SALES_CTE}, d AS (SELECT *, {SALE_MONTH_SQL} AS _d FROM clean)
SELECT code_postal, CAST(year(_d) AS INTEGER) AS annee_mutation, CAST(month(_d) AS INTEGER) AS mois_mutation,
       arrondissement, avg(prix_m2) AS prix_m2_moyen, {median_sql('prix_m2')} AS prix_m2_median,
       min(prix_m2) AS prix_m2_min, max(prix_m2) AS prix_m2_max, count(*) AS nb_transactions,
       avg(surface_reelle_bati) AS surface_moyenne
FROM d GROUP BY code_postal, year(_d), month(_d), arrondissement
"""


def district_stats_by_sale_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded district statistics per month of sale, the district's postal codes pooled."""
    return statistics.district_stats_by_sale_month(_clean(spark, folder))


DISTRICT_STATS_BY_SALE_MONTH_SQL = f"""
WITH {CLEAN_SALES_CTE}, d AS (SELECT *, {SALE_MONTH_SQL} AS _d FROM clean)
SELECT arrondissement, CAST(year(_d) AS INTEGER) AS annee_mutation, CAST(month(_d) AS INTEGER) AS mois_mutation,
       avg(prix_m2) AS prix_m2_moyen, {median_sql('prix_m2')} AS prix_m2_median,
       min(prix_m2) AS prix_m2_min, max(prix_m2) AS prix_m2_max, count(*) AS nb_transactions,
       avg(surface_reelle_bati) AS surface_moyenne
FROM d GROUP BY arrondissement, year(_d), month(_d)
"""


def market_stats_by_sale_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded market summary for every month of sale at once."""
    return statistics.market_stats_by_sale_month(_clean(spark, folder))


MARKET_STATS_BY_SALE_MONTH_SQL = f"""
WITH {CLEAN_SALES_CTE},
d AS (SELECT *, CAST(year({SALE_MONTH_SQL}) AS INTEGER) AS y, CAST(month({SALE_MONTH_SQL}) AS INTEGER) AS mo FROM clean),
dm AS (SELECT y, mo, arrondissement, avg(prix_m2) AS mu FROM d GROUP BY y, mo, arrondissement),
ext AS (SELECT y, mo, arg_min(arrondissement, (-mu, arrondissement)) AS cher,
               arg_min(arrondissement, (mu, arrondissement)) AS moins FROM dm GROUP BY y, mo)
SELECT d.y AS annee_mutation, d.mo AS mois_mutation, count(*) AS nb_transactions_total,
       {median_sql('prix_m2')} AS prix_m2_median_paris, avg(prix_m2) AS prix_m2_moyen_paris,
       {median_sql('surface_reelle_bati')} AS surface_mediane,
       any_value(ext.cher) AS arrdt_plus_cher, any_value(ext.moins) AS arrdt_moins_cher
FROM d JOIN ext ON d.y IS NOT DISTINCT FROM ext.y AND d.mo IS NOT DISTINCT FROM ext.mo
GROUP BY d.y, d.mo
"""


def approx_postal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of unit price per postal code, with exact counts."""
    return approx_quartiles(_clean(spark, folder), ["code_postal"], "prix_m2")


def write_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a publish submits: one per postal row plus the market row."""
    codes = _clean(spark, folder).select("code_postal").distinct()
    return codes.agg((F.count(F.lit(1)) + F.lit(1)).cast("long").alias("n_written"))


WRITE_COUNT_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT (SELECT count(DISTINCT code_postal) FROM clean) + 1 AS n_written
"""


def cast_with_default(spark: SparkSession, folder: str) -> DataFrame:
    """The market summary of department 92 (no Paris code) in stored types."""
    market = statistics.price_statistics_market(_clean(spark, folder, "92"), RUN)
    return merge.conform_market(market)


CAST_WITH_DEFAULT_SQL = """
SELECT 2025 AS annee, 11 AS mois, 0 AS nb_transactions_total, CAST(NULL AS DECIMAL(10,2)) AS prix_m2_median_paris,
       CAST(NULL AS DECIMAL(10,2)) AS prix_m2_moyen_paris, CAST(NULL AS INTEGER) AS arrdt_plus_cher,
       CAST(NULL AS INTEGER) AS arrdt_moins_cher, CAST(NULL AS DECIMAL(10,2)) AS surface_mediane
"""


def conform_curated(spark: SparkSession, folder: str) -> DataFrame:
    """The run's postal statistics in stored types, keys checked."""
    batch = merge.conform_postal(statistics.price_statistics_postal(_clean(spark, folder), RUN))
    merge.check_batch_keys(batch, ("code_postal", "annee", "mois"))
    return batch


CONFORM_CURATED_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT code_postal, arrondissement, 2025 AS annee, 11 AS mois,
       CAST({round2_sql('avg(prix_m2)')} AS DECIMAL(10,2)) AS prix_m2_moyen,
       CAST({round2_sql(median_sql('prix_m2'))} AS DECIMAL(10,2)) AS prix_m2_median,
       CAST({round2_sql('min(prix_m2)')} AS DECIMAL(10,2)) AS prix_m2_min,
       CAST({round2_sql('max(prix_m2)')} AS DECIMAL(10,2)) AS prix_m2_max,
       CAST(count(*) AS INTEGER) AS nb_transactions,
       CAST({round2_sql('avg(surface_reelle_bati)')} AS DECIMAL(10,2)) AS surface_moyenne
FROM clean GROUP BY code_postal, arrondissement
"""


def stamp_audit_time(spark: SparkSession, folder: str) -> DataFrame:
    """The keys of the run's postal rows stamped with the one run timestamp."""
    batch = statistics.stamp_period(_clean(spark, folder).select("code_postal").distinct(), RUN)
    return merge.stamp_audit_time(batch, "updated_at", RUN.run_ts).select("code_postal", "annee", "mois", "updated_at")


STAMP_AUDIT_TIME_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT DISTINCT code_postal, 2025 AS annee, 11 AS mois, TIMESTAMP '2025-11-20 06:00:00' AS updated_at FROM clean
"""


def median_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The run's postal statistics ranked by median, dearest first, top twenty.

    Answers "which Paris districts have the highest median price per m2"
    straight from the sale lines, before anything is stored.
    """
    from immostat.operators.reports import rank_by_median

    stats = statistics.price_statistics_postal(_clean(spark, folder), RUN)
    return rank_by_median(stats, RUN.period)
