"""Cleaning of raw sale lines into the Paris flat sales every statistic uses.

All rules are column expressions over one narrow projection of the partition,
so the department filter reaches the Parquet scan and the rest runs in one
code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat import config
from immostat.functions import (
    district_from_postal,
    extract_postal,
    parse_decimal_comma,
    parse_sale_date,
)

CLEAN_COLUMNS = (
    "date_mutation",
    "code_postal",
    "valeur_fonciere",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "prix_m2",
    "arrondissement",
)

# Reasons a line is dropped, in the order the rules are checked.
REJECTION_REASONS = ("type_local", "nature_mutation", "surface_reelle_bati", "valeur_fonciere", "code_postal")


def _is(c: Column) -> Column:
    # A NULL test counts as failed.
    return F.coalesce(c, F.lit(False))


def is_flat(c: Column | str = "type_local", label: str = config.FLAT_LABEL) -> Column:
    return _is(F.col(c) == F.lit(label) if isinstance(c, str) else c == F.lit(label))


def is_sale(c: Column | str = "nature_mutation", label: str = config.SALE_LABEL) -> Column:
    return _is(F.col(c) == F.lit(label) if isinstance(c, str) else c == F.lit(label))


def area_in_bounds(area: Column, low: float = config.MIN_AREA, high: float = config.MAX_AREA) -> Column:
    # The lower bound is positive, so an area in bounds is never zero.
    return _is(area.between(F.lit(low), F.lit(high)))


def price_above_floor(price: Column, floor: float = config.MIN_PRICE) -> Column:
    return _is(price > F.lit(floor))


def is_paris_code(code: Column, codes: tuple[str, ...] = config.PARIS_POSTAL_CODES) -> Column:
    return _is(code.isin(*codes))


def filter_departments(raw: DataFrame, departments: tuple[str, ...] = config.TARGET_DEPARTMENTS) -> DataFrame:
    """Lines whose department code equals a target exactly (no trimming)."""
    return raw.where(F.col(config.DEPARTMENT_COLUMN).isin(*departments))


def with_parsed(raw: DataFrame) -> DataFrame:
    """Adds ``_price``, ``_area`` and ``_code``: parsed price, area and repaired postal code."""
    return raw.withColumns(
        {
            "_price": parse_decimal_comma("valeur_fonciere"),
            "_area": parse_decimal_comma("surface_reelle_bati"),
            "_code": extract_postal("code_postal"),
        }
    )


def rejection_reason(parsed: DataFrame) -> Column:
    """First cleaning rule a parsed line breaks, or NULL when it is kept."""
    return (
        F.when(~is_flat("type_local"), F.lit("type_local"))
        .when(~is_sale("nature_mutation"), F.lit("nature_mutation"))
        .when(~area_in_bounds(F.col("_area")), F.lit("surface_reelle_bati"))
        .when(~price_above_floor(F.col("_price")), F.lit("valeur_fonciere"))
        .when(~is_paris_code(F.col("_code")), F.lit("code_postal"))
    )


def with_reason(raw: DataFrame) -> DataFrame:
    """Parsed lines with a ``reason`` column (NULL for kept lines)."""
    parsed = with_parsed(raw)
    return parsed.withColumn("reason", rejection_reason(parsed))


def clean_sales(raw: DataFrame, *others: str) -> DataFrame:
    """Eligible flat sales with parsed price and area, repaired postal code,
    unit price and district, and ``others`` of the source columns as they are.
    Repeated lines are kept (they count as sales)."""
    kept = with_parsed(raw).where(
        is_flat("type_local")
        & is_sale("nature_mutation")
        & area_in_bounds(F.col("_area"))
        & price_above_floor(F.col("_price"))
        & is_paris_code(F.col("_code"))
    )
    return kept.select(
        "date_mutation",
        F.col("_code").alias("code_postal"),
        F.col("_price").alias("valeur_fonciere"),
        F.col("_area").alias("surface_reelle_bati"),
        "nombre_pieces_principales",
        F.try_divide(F.col("_price"), F.col("_area")).alias("prix_m2"),
        district_from_postal(F.col("_code")).alias("arrondissement"),
        *others,
    )


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Lines cleaning drops, with every source column and the first rule broken."""
    source = [c for c in raw.columns]
    return with_reason(raw).where(F.col("reason").isNotNull()).select(*source, "reason")


def reason_counts(raw: DataFrame) -> DataFrame:
    """Lines per month of sale and cleaning outcome: ``reason`` is the first
    rule a line breaks, NULL for kept lines. Unreadable dates form their own
    month. Watches the quality of each file, rule by rule."""
    d = parse_sale_date("date_mutation")
    r = with_reason(raw).select(
        F.year(d).cast("int").alias("annee_mutation"), F.month(d).cast("int").alias("mois_mutation"), "reason"
    )
    return r.groupBy("annee_mutation", "mois_mutation", "reason").agg(F.count(F.lit(1)).alias("n"))


def filter_counts(raw: DataFrame) -> DataFrame:
    """One row: lines read and lines kept, in a single pass."""
    return with_reason(raw).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("reason").isNull()).alias("rows_out"),
    )


def unit_price(raw: DataFrame) -> DataFrame:
    """Price per m2 of every line whose price and area parse; NULL for a zero area."""
    parsed = with_parsed(raw).where(F.col("_price").isNotNull() & F.col("_area").isNotNull())
    return parsed.select(
        "valeur_fonciere",
        "surface_reelle_bati",
        F.try_divide(F.col("_price"), F.col("_area")).alias("prix_m2"),
    )


def missing_columns(columns: list[str], required: tuple[str, ...] = config.REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``columns``, in the required order."""
    present = set(columns)
    return [c for c in required if c not in present]


class MissingColumnsError(ValueError):
    """A source file lacks columns the analysis needs."""


def require_columns(df: DataFrame, required: tuple[str, ...] = config.REQUIRED_COLUMNS) -> DataFrame:
    """Fails, naming every missing column, unless ``df`` has all required columns."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df
