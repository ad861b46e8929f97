"""Price-per-m2 statistics of cleaned sales, by postal code, district or month.

Means, minima, maxima and counts are ordinary partial aggregations; medians
come from ``exact_medians``, which stays distributed for skewed groups. The
summaries are joined on their group keys, one row per group on each side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.config import FLAT_LABEL, HOUSE_LABEL, RunParams
from immostat.functions import parse_decimal_comma, parse_sale_date, round_measure
from immostat.operators.cleaning import area_in_bounds, is_sale, price_above_floor
from immostat.operators.combine import combine_single_rows
from immostat.operators.quantiles import grouped_with_medians
from immostat.session import persisted

POSTAL_KEYS = ("code_postal", "arrondissement")
MONTH_KEYS = ("annee_mutation", "mois_mutation")

PRICE_SUMMARY_COLUMNS = (
    "prix_m2_moyen",
    "prix_m2_median",
    "prix_m2_min",
    "prix_m2_max",
    "nb_transactions",
    "surface_moyenne",
)

MARKET_COLUMNS = (
    "nb_transactions_total",
    "prix_m2_median_paris",
    "prix_m2_moyen_paris",
    "surface_mediane",
    "arrdt_plus_cher",
    "arrdt_moins_cher",
)


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two per-group summaries on their keys, NULL keys matching NULL."""
    if not keys:
        return combine_single_rows(left, right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_sale_month(clean: DataFrame) -> DataFrame:
    """Adds the year and month of the sale date (NULL when the date is unreadable)."""
    d = parse_sale_date("date_mutation")
    return clean.withColumns({"annee_mutation": F.year(d).cast("int"), "mois_mutation": F.month(d).cast("int")})


def price_summary(clean: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Unrounded unit-price statistics per group of ``keys``.

    The mean is of per-line ratios, not total price over total area; the
    median is exact; repeated lines count every time.
    """
    keys = list(keys)
    out = grouped_with_medians(
        clean.select(*keys, "prix_m2", "surface_reelle_bati"),
        keys,
        ["prix_m2"],
        [
            F.avg("prix_m2").alias("prix_m2_moyen"),
            F.min("prix_m2").alias("prix_m2_min"),
            F.max("prix_m2").alias("prix_m2_max"),
            F.count(F.lit(1)).alias("nb_transactions"),
            F.avg("surface_reelle_bati").alias("surface_moyenne"),
        ],
    )
    return out.select(*keys, *PRICE_SUMMARY_COLUMNS)


def postal_stats(clean: DataFrame) -> DataFrame:
    """Per (code_postal, arrondissement); 75016 and 75116 stay separate rows."""
    return price_summary(clean, POSTAL_KEYS)


def district_price_statistics(clean: DataFrame) -> DataFrame:
    """Per district, pooling its postal codes."""
    return price_summary(clean, ["arrondissement"])


def postal_stats_by_sale_month(clean: DataFrame) -> DataFrame:
    """Per postal code and month of sale (unreadable dates form their own group)."""
    s = price_summary(with_sale_month(clean), ["code_postal", "annee_mutation", "mois_mutation", "arrondissement"])
    return s.select("code_postal", "annee_mutation", "mois_mutation", "arrondissement", *PRICE_SUMMARY_COLUMNS)


def district_stats_by_sale_month(clean: DataFrame) -> DataFrame:
    """Per district and month of sale, postal codes pooled (unreadable dates form their own month)."""
    s = price_summary(with_sale_month(clean), ["arrondissement", "annee_mutation", "mois_mutation"])
    return s.select("arrondissement", "annee_mutation", "mois_mutation", *PRICE_SUMMARY_COLUMNS)


def district_mean(clean: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Unrounded mean unit price and line count per district (per extra ``keys``)."""
    return clean.groupBy(*keys, "arrondissement").agg(
        F.avg("prix_m2").alias("prix_m2_moyen"), F.count(F.lit(1)).alias("n")
    )


def _dearest(mean: Column, district: Column) -> Column:
    # Highest mean; a tie goes to the lower district number.
    return F.min_by(district, F.struct(-mean, district))


def _cheapest(mean: Column, district: Column) -> Column:
    return F.min_by(district, F.struct(mean, district))


def district_extremes(means: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Dearest and cheapest district by mean unit price.

    Without keys this is one row, NULLs when there is no district.
    """
    m = means.where(F.col("prix_m2_moyen").isNotNull())
    return m.groupBy(*keys).agg(
        _dearest(F.col("prix_m2_moyen"), F.col("arrondissement")).cast("int").alias("arrdt_plus_cher"),
        _cheapest(F.col("prix_m2_moyen"), F.col("arrondissement")).cast("int").alias("arrdt_moins_cher"),
    )


def market_stats(clean: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Market-wide summary computed from the lines (not from postal summaries).

    Without keys: one row even for empty input, with count 0 and NULL measures.
    """
    keys = list(keys)
    with persisted(clean.select(*keys, "prix_m2", "surface_reelle_bati", "arrondissement")) as rows:
        base = grouped_with_medians(
            rows,
            keys,
            ["prix_m2", "surface_reelle_bati"],
            [F.count(F.lit(1)).alias("nb_transactions_total"), F.avg("prix_m2").alias("prix_m2_moyen_paris")],
        ).select(
            *keys,
            "nb_transactions_total",
            "prix_m2_moyen_paris",
            F.col("prix_m2_median").alias("prix_m2_median_paris"),
            F.col("surface_reelle_bati_median").alias("surface_mediane"),
        )
        ext = district_extremes(district_mean(rows, keys), keys).checkpoint(eager=True)
    out = _join_on_keys(base, ext, keys, "left")
    return out.select(*keys, *MARKET_COLUMNS)


def market_stats_by_sale_month(clean: DataFrame) -> DataFrame:
    """Market summary for every month of sale at once."""
    return market_stats(with_sale_month(clean), list(MONTH_KEYS))


def national_price_statistics(raw: DataFrame) -> DataFrame:
    """Unit prices of ordinary sales of flats and houses, by year, at three levels (``niveau``).

    Communes, departments and the whole country; codes that a level pools are NULL. A
    one-digit department code gets its leading zero. Sales with an unreadable date form a year of their own.
    """
    parsed = raw.withColumns({"_price": parse_decimal_comma("valeur_fonciere"), "_area": parse_decimal_comma("surface_reelle_bati")})
    dept = F.when(F.col("code_departement").rlike("^[0-9]$"), F.concat(F.lit("0"), "code_departement")).otherwise(F.col("code_departement"))
    kept = parsed.where(
        is_sale("nature_mutation") & F.col("type_local").isin(FLAT_LABEL, HOUSE_LABEL) & area_in_bounds(F.col("_area")) & price_above_floor(F.col("_price"))
    ).select(
        dept.alias("code_departement"),
        "code_commune",
        "type_local",
        F.year(parse_sale_date("date_mutation")).cast("int").alias("annee_mutation"),
        (F.col("_price") / F.col("_area")).alias("prix_m2"),
    )
    levels = {"commune": ("code_departement", "code_commune"), "departement": ("code_departement",), "pays": ()}
    out = []
    with persisted(kept) as rows:
        for level, places in levels.items():
            keys = [*places, "type_local", "annee_mutation"]
            found = grouped_with_medians(rows, keys, ["prix_m2"], [F.count(F.lit(1)).alias("nb_transactions"), F.avg("prix_m2").alias("prix_m2_moyen")])
            codes = [F.col(c) if c in places else F.lit(None).cast("string").alias(c) for c in levels["commune"]]
            out.append(found.select(F.lit(level).alias("niveau"), *codes, *keys[-2:], "nb_transactions", "prix_m2_median", "prix_m2_moyen"))
    return reduce(DataFrame.unionByName, out)


def stamp_period(df: DataFrame, run: RunParams) -> DataFrame:
    """Labels rows with the run's year and month, whatever the sale dates say."""
    return df.withColumns({"annee": F.lit(run.year).cast("int"), "mois": F.lit(run.month).cast("int")})


def price_statistics_postal(clean: DataFrame, run: RunParams) -> DataFrame:
    """Postal statistics as the daily analysis returns them: stamped and rounded."""
    s = postal_stats(clean)
    s = stamp_period(s, run)
    return s.select(
        "code_postal",
        "arrondissement",
        "annee",
        "mois",
        *[round_measure(c).alias(c) for c in ("prix_m2_moyen", "prix_m2_median", "prix_m2_min", "prix_m2_max")],
        "nb_transactions",
        round_measure("surface_moyenne").alias("surface_moyenne"),
    )


def price_statistics_market(clean: DataFrame, run: RunParams) -> DataFrame:
    """The run month's market summary, measures rounded half to even."""
    s = stamp_period(market_stats(clean), run)
    return s.select(
        "annee",
        "mois",
        "nb_transactions_total",
        round_measure("prix_m2_median_paris").alias("prix_m2_median_paris"),
        round_measure("prix_m2_moyen_paris").alias("prix_m2_moyen_paris"),
        "arrdt_plus_cher",
        "arrdt_moins_cher",
        round_measure("surface_mediane").alias("surface_mediane"),
    )
