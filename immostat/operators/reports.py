"""Rankings and fixed-width report lines, built as DataFrames.

A report is a table of (position, line); the title and the two header lines
are plain strings returned beside it, since they hold only run parameters.
NULL values print as 0, and every number is formatted from a double with '.'
as decimal mark and no grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.config import RANKING_SIZE, previous_month
from immostat.functions.periods import period_index

RANKED_COLUMNS = (
    "code_postal",
    "arrondissement",
    "prix_m2_median",
    "prix_m2_moyen",
    "nb_transactions",
    "surface_moyenne",
)

# Field widths of a ranking line: district, median, mean, count, mean area.
RANKING_WIDTHS = (13, 15, 14, 11, 14)
# Field widths of a trend line: district, previous median, current median, variation.
TREND_WIDTHS = (13, 10, 10, 10)


def _ranking_order() -> list[Column]:
    return [F.col("prix_m2_median").desc_nulls_first(), F.col("code_postal").asc()]


def rank_by_median(postal: DataFrame, period: tuple[int, int], k: int = RANKING_SIZE) -> DataFrame:
    """Top ``k`` stored rows of a month by median, dearest first, NULL first."""
    year, month = period
    rows = postal.where((F.col("annee") == year) & (F.col("mois") == month))
    top = rows.orderBy(*_ranking_order()).limit(k)
    pos = F.row_number().over(Window.orderBy(*_ranking_order())).cast("int")
    return top.select(pos.alias("position"), *RANKED_COLUMNS)


def rank_every_month(postal: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Top ``k`` rows of every stored month, ranked within the month."""
    w = Window.partitionBy("annee", "mois").orderBy(*_ranking_order())
    ranked = postal.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("annee", "mois", "position", *RANKED_COLUMNS)


def rank_history(postal: DataFrame) -> DataFrame:
    """Rank of every stored row within its month, and how it changed from the calendar month before.

    Months are never bridged: a postal code without a row in the month before has no
    earlier rank. A negative change is a move towards first place.
    """
    rank = F.row_number().over(Window.partitionBy("annee", "mois").orderBy(*_ranking_order())).cast("int")
    own = Window.partitionBy("code_postal").orderBy("_month")
    ranked = postal.withColumns({"rang": rank, "_month": period_index("annee", "mois")})
    before = F.when(F.lag("_month").over(own) == F.col("_month") - 1, F.lag("rang").over(own))
    return ranked.withColumn("rang_precedent", before).select(
        "annee", "mois", "code_postal", "arrondissement", "prix_m2_median", "rang", "rang_precedent",
        (F.col("rang") - F.col("rang_precedent")).alias("variation_rang"),
    )


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def ranking_line() -> Column:
    """District, median, mean, count and mean area, right-aligned and ' | '-separated."""
    w = RANKING_WIDTHS
    fmt = f"%{w[0]}d | %{w[1]}.2f | %{w[2]}.2f | %{w[3]}d | %{w[4]}.2f"
    return F.format_string(
        fmt,
        F.coalesce(F.col("arrondissement").cast("int"), F.lit(0)),
        _num("prix_m2_median"),
        _num("prix_m2_moyen"),
        F.coalesce(F.col("nb_transactions").cast("long"), F.lit(0)),
        _num("surface_moyenne"),
    )


def trend_line() -> Column:
    """District, previous median, current median and variation."""
    w = TREND_WIDTHS
    fmt = f"%{w[0]}d | %{w[1]}.2f | %{w[2]}.2f | %{w[3]}.2f"
    return F.format_string(
        fmt,
        F.coalesce(F.col("arrondissement").cast("int"), F.lit(0)),
        _num("prix_m2_median_precedent"),
        _num("prix_m2_median_courant"),
        _num("variation_pct"),
    )


def ranking_lines(ranked: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys..., position, line) for ranked rows."""
    return ranked.select(*keys, "position", ranking_line().alias("line"))


def trend_lines(sorted_pairs: DataFrame) -> DataFrame:
    """(position, line) for month-over-month pairs in trend order."""
    return sorted_pairs.select("position", trend_line().alias("line"))


def headings(names: tuple[str, ...], widths: tuple[int, ...]) -> list[str]:
    """Column names and a rule below them, in line with the fields of these widths."""
    return [" | ".join(n.rjust(w) for n, w in zip(names, widths, strict=True)), "-+-".join("-" * w for w in widths)]


def ranking_header(period: tuple[int, int], n_written: int) -> list[str]:
    """Title and two header lines of a ranking report."""
    year, month = period
    names = ("district", "median EUR/m2", "mean EUR/m2", "sales", "mean area m2")
    return [f"Price per m2 ranking ({year}-{month:02d}) - {n_written} row(s) written", *headings(names, RANKING_WIDTHS)]


def trend_header(period: tuple[int, int]) -> list[str]:
    """Title and two header lines of a trend report."""
    year, month = period
    py, pm = previous_month(year, month)
    return [
        f"Price per m2 trend ({year}-{month:02d} vs {py}-{pm:02d})",
        *headings(("district", "previous", "current", "change %"), TREND_WIDTHS),
    ]


def monthly_reports(lines: DataFrame, n_written: DataFrame) -> DataFrame:
    """(annee, mois, position, line) of ranking reports for many months: a title and two header lines before each month's lines.

    ``n_written`` has the number of stored rows (``n``) of each month.
    """
    title, *rest = ranking_header((0, 0), 0)
    month = F.format_string("%d-%02d", "annee", "mois")
    named = F.replace(F.replace(F.lit(title), F.lit("0-00"), month), F.lit(" 0 row"), F.format_string(" %d row", "n"))
    heads = n_written.select("annee", "mois", F.posexplode(F.array(named, *map(F.lit, rest))).alias("_i", "line"))
    return heads.select("annee", "mois", (F.col("_i") - len(rest)).alias("position"), "line").unionByName(lines)


def no_reference_line(period: tuple[int, int]) -> str:
    """The single line of a trend report when the previous month has no rows."""
    year, month = period
    py, pm = previous_month(year, month)
    return f"No trend computed for {year}-{month:02d} (no reference month {py}-{pm:02d})."
