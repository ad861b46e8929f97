"""Queries over the stored monthly tables: rankings, trends, upserts, run-book checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat import schemas
from immostat.config import previous_month
from immostat.functions import previous_period as prev_period_cols
from immostat.operators import cleaning, merge, reports, statistics, trends
from immostat.plans import backfill, daily, publishing, reporting
from immostat.queries.common import (
    CLEAN_SALES_CTE,
    PERIOD,
    RUN,
    analysed_partition,
    median_sql,
    read,
    round2_sql,
    upsert_sql,
)
from immostat.session import scratch_dir, table_path
from immostat.sources import curated

RANKING_WRITTEN = 22


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table as given, in its declared layout and types."""
    schema = schemas.TABLE_SCHEMAS[name]
    df = read(spark, folder, name)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def postal(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, folder, schemas.POSTAL_TABLE)


def market(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, folder, schemas.MARKET_TABLE)


def warehouse_copy(spark: SparkSession, folder: str, names: tuple[str, ...]) -> str:
    """A fresh warehouse under the checkpoint root holding copies of the given tables."""
    root = scratch_dir(spark, "warehouse")
    for name in names:
        curated.import_table(spark, table_path(folder, name), root, name)
    return root


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    """Stored postal rows of October 2025."""
    y, m = PERIOD
    return postal(spark, folder).where((F.col("annee") == y) & (F.col("mois") == m))


FILTER_PERIOD_SQL = "SELECT * FROM prix_m2_arrondissement WHERE annee = 2025 AND mois = 10"


def rank_by_median(spark: SparkSession, folder: str) -> DataFrame:
    """Top twenty stored postal rows of October 2025 by median, dearest first."""
    return reports.rank_by_median(postal(spark, folder), PERIOD)


RANK_BY_MEDIAN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY prix_m2_median DESC NULLS FIRST, code_postal) AS INTEGER) AS position,
       code_postal, arrondissement, prix_m2_median, prix_m2_moyen, nb_transactions, surface_moyenne
FROM prix_m2_arrondissement WHERE annee = 2025 AND mois = 10
ORDER BY prix_m2_median DESC NULLS FIRST, code_postal LIMIT 20
"""


def scan_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen columns of the stored postal table, all months."""
    return postal(spark, folder).select("code_postal", "annee", "mois", "prix_m2_median")


SCAN_CURATED_SQL = "SELECT code_postal, annee, mois, prix_m2_median FROM prix_m2_arrondissement"


def curated_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored postal rows."""
    return postal(spark, folder).agg(F.count(F.lit(1)).alias("n"))


CURATED_COUNT_SQL = "SELECT count(*) AS n FROM prix_m2_arrondissement"


def latest_market_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently computed market row (NULL date counts as latest)."""
    order = [F.col("date_calcul").desc_nulls_first(), F.col("annee").desc(), F.col("mois").desc()]
    return market(spark, folder).orderBy(*order).limit(1)


LATEST_MARKET_STATS_SQL = (
    "SELECT * FROM stats_marche ORDER BY date_calcul DESC NULLS FIRST, annee DESC, mois DESC LIMIT 1"
)

_Y, _M = PERIOD

# Variation in hundredths from integer cents c (current) and p (previous), half away from zero.
_VARIATION_SQL = (
    "CAST(sign(c - p) * ((20000 * abs(c - p) + p) // nullif(2 * p, 0)) / 100.0 AS DECIMAL(10,2))"
)

def month_over_month_sql(table: str, period: tuple[int, int]) -> str:
    """DuckDB form of ``month_over_month`` over a postal table (or CTE) for one month."""
    y, m = period
    py, pm = previous_month(*period)
    return f"""
SELECT arrondissement, prix_m2_median_courant, prix_m2_median_precedent,
       CASE WHEN p > 0 THEN {_VARIATION_SQL}
            WHEN p < 0 THEN CAST(-sign(c - p) * ((20000 * abs(c - p) - p) // (-2 * p)) / 100.0 AS DECIMAL(10,2)) END
         AS variation_pct
FROM (
  SELECT a.arrondissement, a.prix_m2_median AS prix_m2_median_courant, b.prix_m2_median AS prix_m2_median_precedent,
         CAST(a.prix_m2_median * 100 AS BIGINT) AS c, CAST(b.prix_m2_median * 100 AS BIGINT) AS p
  FROM {table} a JOIN {table} b ON a.arrondissement = b.arrondissement
  WHERE a.annee = {y} AND a.mois = {m} AND b.annee = {py} AND b.mois = {pm})
"""


MONTH_OVER_MONTH_SQL = month_over_month_sql("prix_m2_arrondissement", PERIOD)


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """October 2025 stored rows paired with September's rows of the same district."""
    return trends.month_over_month(postal(spark, folder), PERIOD)


def sort_trend(spark: SparkSession, folder: str) -> DataFrame:
    """October 2025 pairs from the largest rise to the largest fall."""
    return trends.sort_trend(trends.month_over_month(postal(spark, folder), PERIOD))


SORT_TREND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY variation_pct DESC NULLS FIRST, arrondissement,
         prix_m2_median_precedent, prix_m2_median_courant) AS INTEGER) AS position, *
FROM ({MONTH_OVER_MONTH_SQL})
"""


def trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the trend report of October 2025, headings included, and returns its lines."""
    report = reporting.trend_report(trends.month_over_month(postal(spark, folder), PERIOD), PERIOD)
    report.write(f"{scratch_dir(spark, 'reports')}/trend")
    return report.lines


TREND_LINES_SQL = f"""
SELECT position, printf('%13d | %10.2f | %10.2f | %10.2f', arrondissement,
       CAST(coalesce(prix_m2_median_precedent, 0) AS DOUBLE), CAST(coalesce(prix_m2_median_courant, 0) AS DOUBLE),
       CAST(coalesce(variation_pct, 0) AS DOUBLE)) AS line
FROM ({SORT_TREND_SQL})
"""

def summary_sql(pairs_sql: str, period: tuple[int, int]) -> str:
    """DuckDB form of ``trend_summary`` of one month's pairs, labelled with the month."""
    y, m = period
    return f"""
SELECT {y} AS annee, {m} AS mois,
       arg_min(arrondissement, (-variation_pct, arrondissement)) AS arrdt_plus_hausse,
       arg_min(arrondissement, (variation_pct, arrondissement)) AS arrdt_plus_baisse,
       max(variation_pct) AS variation_max_pct, min(variation_pct) AS variation_min_pct,
       CAST(round_even(sum(CAST(variation_pct * 100 AS BIGINT)) / count(*), 0) / 100 AS DECIMAL(10,2))
         AS tendance_moyenne_pct
FROM ({pairs_sql}) WHERE variation_pct IS NOT NULL
"""


_SUMMARY_SQL = summary_sql(MONTH_OVER_MONTH_SQL, PERIOD)


def trend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The five trend figures of October 2025."""
    s = trends.trend_summary(trends.month_over_month(postal(spark, folder), PERIOD))
    return s.select(F.lit(_Y).cast("int").alias("annee"), F.lit(_M).cast("int").alias("mois"), *trends.SUMMARY_COLUMNS)


TREND_SUMMARY_SQL = f"""
SELECT annee, mois, arrdt_plus_hausse, arrdt_plus_baisse, variation_max_pct, variation_min_pct,
       tendance_moyenne_pct FROM ({_SUMMARY_SQL})
"""


def trend_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Districts and values of the largest and smallest variation of October 2025."""
    s = trends.trend_summary(trends.month_over_month(postal(spark, folder), PERIOD))
    return s.select("arrdt_plus_hausse", "variation_max_pct", "arrdt_plus_baisse", "variation_min_pct")


TREND_EXTREMES_SQL = (
    f"SELECT arrdt_plus_hausse, variation_max_pct, arrdt_plus_baisse, variation_min_pct FROM ({_SUMMARY_SQL})"
)


def trend_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean variation of October 2025, every pair counted."""
    return trends.trend_summary(trends.month_over_month(postal(spark, folder), PERIOD)).select("tendance_moyenne_pct")


TREND_MEAN_SQL = f"SELECT tendance_moyenne_pct FROM ({_SUMMARY_SQL})"


def trend_history(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month district pairs of every stored month."""
    return trends.trend_history(postal(spark, folder))


TREND_HISTORY_SQL = """
SELECT annee, mois, arrondissement, prix_m2_median_courant, prix_m2_median_precedent,
       CASE WHEN p <> 0 THEN CAST(sign(c - p) * sign(p) * ((20000 * abs(c - p) + abs(p)) // (2 * abs(p))) / 100.0
         AS DECIMAL(10,2)) END AS variation_pct
FROM (
  SELECT a.annee, a.mois, a.arrondissement, a.prix_m2_median AS prix_m2_median_courant,
         b.prix_m2_median AS prix_m2_median_precedent,
         CAST(a.prix_m2_median * 100 AS BIGINT) AS c, CAST(b.prix_m2_median * 100 AS BIGINT) AS p
  FROM prix_m2_arrondissement a JOIN prix_m2_arrondissement b
    ON a.arrondissement = b.arrondissement AND a.annee * 12 + a.mois = b.annee * 12 + b.mois + 1)
"""


def percent_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each postal code's stored median from the month before, whole history."""
    h = trends.trend_history(postal(spark, folder), join_key="code_postal")
    return h.select(
        "code_postal",
        "annee",
        "mois",
        F.col("prix_m2_median_courant").alias("current"),
        F.col("prix_m2_median_precedent").alias("previous"),
        "variation_pct",
    )


PERCENT_CHANGE_SQL = """
SELECT code_postal, annee, mois, current, previous,
       CASE WHEN p <> 0 THEN CAST(sign(c - p) * sign(p) * ((20000 * abs(c - p) + abs(p)) // (2 * abs(p))) / 100.0
         AS DECIMAL(10,2)) END AS variation_pct
FROM (
  SELECT a.code_postal, a.annee, a.mois, a.prix_m2_median AS current, b.prix_m2_median AS previous,
         CAST(a.prix_m2_median * 100 AS BIGINT) AS c, CAST(b.prix_m2_median * 100 AS BIGINT) AS p
  FROM prix_m2_arrondissement a JOIN prix_m2_arrondissement b
    ON a.code_postal = b.code_postal AND a.annee * 12 + a.mois = b.annee * 12 + b.mois + 1)
"""


def previous_period(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar month before each stored month."""
    periods = postal(spark, folder).select("annee", "mois").distinct()
    py, pm = prev_period_cols("annee", "mois")
    return periods.select("annee", "mois", py.alias("prev_annee"), pm.alias("prev_mois"))


PREVIOUS_PERIOD_SQL = """
SELECT DISTINCT annee, mois, CASE WHEN mois = 1 THEN annee - 1 ELSE annee END AS prev_annee,
       CASE WHEN mois = 1 THEN 12 ELSE mois - 1 END AS prev_mois FROM prix_m2_arrondissement
"""


def district_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every district for every stored month, with its change from the month before."""
    return reports.rank_history(postal(spark, folder))


DISTRICT_RANK_HISTORY_SQL = """
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY annee, mois ORDER BY prix_m2_median DESC NULLS FIRST, code_postal) AS INTEGER) AS rang
  FROM prix_m2_arrondissement)
SELECT r.annee, r.mois, r.code_postal, r.arrondissement, r.prix_m2_median, r.rang, b.rang AS rang_precedent, r.rang - b.rang AS variation_rang
FROM r LEFT JOIN r b ON b.code_postal = r.code_postal AND b.annee * 12 + b.mois = r.annee * 12 + r.mois - 1
"""


def ranking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a ranking report for every stored month, twenty rows each below its headings, and returns their lines."""
    stored_rows = postal(spark, folder)
    lines = reports.ranking_lines(reports.rank_every_month(stored_rows), ("annee", "mois"))
    reporting.write_monthly_reports(lines, stored_rows, f"{scratch_dir(spark, 'reports')}/ranking")
    return lines


RANKING_LINES_SQL = """
SELECT annee, mois, position,
       printf('%13d | %15.2f | %14.2f | %11d | %14.2f', arrondissement, CAST(coalesce(prix_m2_median, 0) AS DOUBLE),
              CAST(coalesce(prix_m2_moyen, 0) AS DOUBLE), coalesce(nb_transactions, 0),
              CAST(coalesce(surface_moyenne, 0) AS DOUBLE)) AS line
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY annee, mois ORDER BY prix_m2_median DESC NULLS FIRST, code_postal)
        AS INTEGER) AS position FROM prix_m2_arrondissement)
WHERE position <= 20
"""


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ranking report of October 2025 (22 rows written), headings included, and returns its lines."""
    report = reporting.ranking_report_of(postal(spark, folder), PERIOD, RANKING_WRITTEN)
    report.write(f"{scratch_dir(spark, 'reports')}/ranking")
    return report.lines


RANKING_REPORT_SQL = """
SELECT position, line FROM (
SELECT mois, annee, position,
       printf('%13d | %15.2f | %14.2f | %11d | %14.2f', arrondissement, CAST(coalesce(prix_m2_median, 0) AS DOUBLE),
              CAST(coalesce(prix_m2_moyen, 0) AS DOUBLE), coalesce(nb_transactions, 0),
              CAST(coalesce(surface_moyenne, 0) AS DOUBLE)) AS line
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY annee, mois ORDER BY prix_m2_median DESC NULLS FIRST, code_postal)
        AS INTEGER) AS position FROM prix_m2_arrondissement)
WHERE position <= 20) WHERE annee = 2025 AND mois = 10
"""


def trend_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Stores October 2025's trend figures in a copy of the market table; returns that table."""
    root = warehouse_copy(spark, folder, (schemas.POSTAL_TABLE, schemas.MARKET_TABLE))
    reporting.trend_analysis(spark, root, PERIOD)
    return curated.read_table(spark, root, schemas.MARKET_TABLE)


def trend_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputes every stored month's trend figures in a copy of the market table."""
    root = warehouse_copy(spark, folder, (schemas.POSTAL_TABLE, schemas.MARKET_TABLE))
    reporting.trend_backfill(spark, root)
    return curated.read_table(spark, root, schemas.MARKET_TABLE)


def reset_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Clears October 2025's trend figures in a copy of the market table."""
    root = warehouse_copy(spark, folder, (schemas.MARKET_TABLE,))
    table = curated.read_table(spark, root, schemas.MARKET_TABLE)
    empty = merge.empty_trend(spark, [PERIOD])
    updated = curated.materialized(merge.apply_trend(merge.touched(table, empty), empty))
    curated.write_table(updated, root, schemas.MARKET_TABLE)
    return curated.read_table(spark, root, schemas.MARKET_TABLE)


RESET_TREND_SQL = """
SELECT annee, mois, nb_transactions_total, prix_m2_median_paris, prix_m2_moyen_paris, arrdt_plus_cher, arrdt_moins_cher,
  CASE WHEN annee = 2025 AND mois = 10 THEN NULL ELSE arrdt_plus_hausse END AS arrdt_plus_hausse,
  CASE WHEN annee = 2025 AND mois = 10 THEN NULL ELSE arrdt_plus_baisse END AS arrdt_plus_baisse,
  CASE WHEN annee = 2025 AND mois = 10 THEN NULL ELSE variation_max_pct END AS variation_max_pct,
  CASE WHEN annee = 2025 AND mois = 10 THEN NULL ELSE variation_min_pct END AS variation_min_pct,
  CASE WHEN annee = 2025 AND mois = 10 THEN NULL ELSE tendance_moyenne_pct END AS tendance_moyenne_pct,
  surface_mediane, date_calcul
FROM stats_marche
"""


def _run_clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(analysed_partition(spark, folder))


def publish_postal_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the run's postal statistics into a copy of the stored postal table."""
    root = warehouse_copy(spark, folder, (schemas.POSTAL_TABLE,))
    batch = merge.conform_postal(statistics.price_statistics_postal(_run_clean(spark, folder), RUN))
    publishing.upsert_postal(spark, root, batch, RUN.run_ts)
    return curated.read_table(spark, root, schemas.POSTAL_TABLE)


def publish_market_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the run's market summary into a copy of the stored market table."""
    root = warehouse_copy(spark, folder, (schemas.MARKET_TABLE,))
    batch = merge.conform_market(statistics.price_statistics_market(_run_clean(spark, folder), RUN))
    publishing.upsert_market(spark, root, batch, RUN.run_ts)
    return curated.read_table(spark, root, schemas.MARKET_TABLE)


def archive_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily job from the zipped source files, on a copy of the stored tables; returns the market table."""
    wh = daily.Warehouse(warehouse_copy(spark, folder, (schemas.POSTAL_TABLE, schemas.MARKET_TABLE)))
    daily.daily_run(spark, read(spark, folder, "archives"), wh, RUN)
    return curated.read_table(spark, wh.tables, schemas.MARKET_TABLE)


def backfill_postal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds a copy of the stored postal table for every sale month in one merge."""
    root = warehouse_copy(spark, folder, (schemas.POSTAL_TABLE,))
    backfill.backfill_postal_history(spark, root, _run_clean(spark, folder), RUN.run_ts)
    return curated.read_table(spark, root, schemas.POSTAL_TABLE)




_POSTAL_COLUMNS = tuple(f.name for f in schemas.POSTAL_SCHEMA.fields)
_MARKET_COLUMNS = tuple(f.name for f in schemas.MARKET_SCHEMA.fields)

_POSTAL_BATCH_SQL = f"""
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

PUBLISH_POSTAL_STATS_SQL = upsert_sql(
    "prix_m2_arrondissement", _POSTAL_BATCH_SQL, _POSTAL_COLUMNS, schemas.POSTAL_KEY, schemas.POSTAL_MEASURES, "updated_at"
)

_MARKET_BATCH_SQL = f"""
WITH {CLEAN_SALES_CTE}, m AS (SELECT arrondissement, avg(prix_m2) AS mu FROM clean GROUP BY arrondissement)
SELECT 2025 AS annee, 11 AS mois, CAST(count(*) AS INTEGER) AS nb_transactions_total,
       CAST({round2_sql(median_sql('prix_m2'))} AS DECIMAL(10,2)) AS prix_m2_median_paris,
       CAST({round2_sql('avg(prix_m2)')} AS DECIMAL(10,2)) AS prix_m2_moyen_paris,
       (SELECT arrondissement FROM m ORDER BY mu DESC, arrondissement LIMIT 1) AS arrdt_plus_cher,
       (SELECT arrondissement FROM m ORDER BY mu ASC, arrondissement LIMIT 1) AS arrdt_moins_cher,
       CAST({round2_sql(median_sql('surface_reelle_bati'))} AS DECIMAL(10,2)) AS surface_mediane
FROM clean
"""

_NEW_MONTH_TRENDS = {
    "arrdt_plus_hausse": "CAST(NULL AS INTEGER)",
    "arrdt_plus_baisse": "CAST(NULL AS INTEGER)",
    "variation_max_pct": "CAST(NULL AS DECIMAL(10,2))",
    "variation_min_pct": "CAST(NULL AS DECIMAL(10,2))",
    "tendance_moyenne_pct": "CAST(NULL AS DECIMAL(10,2))",
}

PUBLISH_MARKET_STATS_SQL = upsert_sql(
    "stats_marche", _MARKET_BATCH_SQL, _MARKET_COLUMNS, schemas.MARKET_KEY, schemas.MARKET_MEASURES, "date_calcul",
    _NEW_MONTH_TRENDS,
)


def trend_update_sql(summary: str, every_month: bool, target: str = "stats_marche") -> str:
    """DuckDB form of setting the five trend columns from ``summary`` (annee, mois, five figures).

    ``every_month`` sets them on every stored month (NULL without a summary);
    otherwise only months present in the summary change.
    """
    cols = []
    for c in _MARKET_COLUMNS:
        if c in schemas.TREND_COLUMNS:
            cols.append(f"s.{c}" if every_month else f"CASE WHEN s.annee IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}")
        else:
            cols.append(f"t.{c}")
    return f"""
WITH s AS ({summary})
SELECT {', '.join(cols)} FROM {target} t LEFT JOIN s ON t.annee = s.annee AND t.mois = s.mois
"""


TREND_ANALYSIS_SQL = trend_update_sql(TREND_SUMMARY_SQL, every_month=False)

_HISTORY_SUMMARY_SQL = f"""
SELECT annee, mois,
       arg_min(arrondissement, (-variation_pct, arrondissement)) AS arrdt_plus_hausse,
       arg_min(arrondissement, (variation_pct, arrondissement)) AS arrdt_plus_baisse,
       max(variation_pct) AS variation_max_pct, min(variation_pct) AS variation_min_pct,
       CAST(round_even(sum(CAST(variation_pct * 100 AS BIGINT)) / count(*), 0) / 100 AS DECIMAL(10,2))
         AS tendance_moyenne_pct
FROM ({TREND_HISTORY_SQL}) WHERE variation_pct IS NOT NULL GROUP BY annee, mois
"""

TREND_BACKFILL_SQL = trend_update_sql(_HISTORY_SUMMARY_SQL, every_month=True)
