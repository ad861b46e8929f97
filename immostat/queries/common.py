"""Shared inputs and example parameters of the ready-made queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat import config, schemas
from immostat.config import RunParams
from immostat.session import table_path

# Example run: 20 November 2025 at 06:00, landing departments 75 and 92.
RUN = RunParams.of("2025-11-20", "2025-11-20 06:00:00")
# Example stored month for rankings and trends.
PERIOD = (2025, 10)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def mutations(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "mutations").select(*schemas.RAW_COLUMNS)


def analysed_partition(spark: SparkSession, folder: str, dept: str = config.ANALYSED_DEPARTMENT) -> DataFrame:
    """Lines of the analysed department, as landing would have partitioned them."""
    return mutations(spark, folder).where(F.col(config.DEPARTMENT_COLUMN) == F.lit(dept))


# SQL fragments shared by the reference SQL of several queries (DuckDB dialect).
DECIMAL_RE = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def parse_sql(col: str) -> str:
    """DuckDB form of ``parse_decimal_comma``."""
    t = f"replace({col}, ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST(trim({t}) AS DOUBLE) END)"


def postal_sql(col: str) -> str:
    """DuckDB form of ``extract_postal``."""
    return f"NULLIF(regexp_extract({col}, '[0-9]{{5}}'), '')"


def district_sql(code: str) -> str:
    return f"(CASE WHEN {code} = '75116' THEN 16 ELSE TRY_CAST(right({code}, 2) AS INTEGER) END)"


def median_sql(col: str) -> str:
    """Exact median, mean of the two middle values."""
    return f"((quantile_disc({col}, 0.5) - quantile_disc(-{col}, 0.5)) / 2.0)"


def round2_sql(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


PARIS_CODES_SQL = ", ".join(f"'{c}'" for c in config.PARIS_POSTAL_CODES)

PARSED_CTE = f"""
parsed AS (
  SELECT *, {parse_sql('valeur_fonciere')} AS _price, {parse_sql('surface_reelle_bati')} AS _area,
         {postal_sql('code_postal')} AS _code
  FROM mutations WHERE code_departement = '75'
)"""

CLEAN_SALES_CTE = PARSED_CTE + f""",
clean AS (
  SELECT date_mutation, _code AS code_postal, _price AS valeur_fonciere, _area AS surface_reelle_bati,
         nombre_pieces_principales, _price / _area AS prix_m2, {district_sql('_code')} AS arrondissement
  FROM parsed
  WHERE type_local = 'Appartement' AND nature_mutation = 'Vente' AND _area BETWEEN 9 AND 500
    AND _price > 10000 AND _code IN ({PARIS_CODES_SQL})
)"""


RUN_TS_SQL = "TIMESTAMP '2025-11-20 06:00:00'"


def upsert_sql(
    target: str,
    batch: str,
    columns: tuple[str, ...],
    key: tuple[str, ...],
    replace: tuple[str, ...],
    audit: str,
    inserted: dict[str, str] | None = None,
) -> str:
    """DuckDB form of a keyed upsert: ``batch`` (a query) merged into table ``target``.

    Matched rows take the batch's ``replace`` columns and the run timestamp in
    ``audit``; other columns keep the stored value. New keys are inserted with
    the batch's columns, ``inserted`` giving expressions for columns the
    batch does not carry.
    """
    inserted = inserted or {}
    on = " AND ".join(f"t.{k} = b.{k}" for k in key)
    matched = []
    for c in columns:
        if c == audit:
            matched.append(f"CASE WHEN b.{key[0]} IS NOT NULL THEN {RUN_TS_SQL} ELSE t.{c} END AS {c}")
        elif c in replace:
            matched.append(f"CASE WHEN b.{key[0]} IS NOT NULL THEN b.{c} ELSE t.{c} END AS {c}")
        else:
            matched.append(f"t.{c}")
    new = []
    for c in columns:
        if c == audit:
            new.append(f"{RUN_TS_SQL} AS {c}")
        elif c in inserted:
            new.append(f"{inserted[c]} AS {c}")
        else:
            new.append(f"b.{c}")
    return f"""
WITH b AS ({batch})
SELECT {', '.join(matched)} FROM {target} t LEFT JOIN b ON {on}
UNION ALL
SELECT {', '.join(new)} FROM b WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {on})
"""
