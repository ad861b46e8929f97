"""Backfills against per-month recomputation, typed sales, and number parsing."""

import datetime as dt
import decimal
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from immostat import schemas
from immostat.functions import parse_decimal_comma
from immostat.functions.parsing import DECIMAL_PATTERN
from immostat.operators import cleaning, statistics, trends, typed
from immostat.plans import backfill, reporting
from immostat.queries import cleaning as cleaning_queries
from immostat.queries.common import analysed_partition
from immostat.session import table_path
from immostat.sources import curated

D = decimal.Decimal
RUN_TS = dt.datetime(2025, 11, 20, 6)


def _import(spark, folder, root, names):
    for n in names:
        curated.import_table(spark, table_path(folder, n), root, n)


def test_trend_backfill_equals_month_by_month(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    root = str(tmp_path)
    _import(spark, folder, root, (schemas.POSTAL_TABLE, schemas.MARKET_TABLE))
    before = {(r["annee"], r["mois"]): r for r in curated.read_table(spark, root, schemas.MARKET_TABLE).collect()}
    reporting.trend_backfill(spark, root)
    after = {(r["annee"], r["mois"]): r for r in curated.read_table(spark, root, schemas.MARKET_TABLE).collect()}
    assert set(after) == set(before)
    postal = curated.read_table(spark, root, schemas.POSTAL_TABLE)
    months = sorted(before)
    for period in months[:: max(1, len(months) // 12)] + [(2025, 10), (2020, 5), (2021, 9)]:
        if period not in after:
            continue
        want = trends.trend_summary(trends.month_over_month(postal, period)).first()
        got = after[period]
        assert tuple(got[c] for c in trends.SUMMARY_COLUMNS) == tuple(want[c] for c in trends.SUMMARY_COLUMNS), period
        assert got["date_calcul"] == before[period]["date_calcul"]
        assert got["nb_transactions_total"] == before[period]["nb_transactions_total"]


def test_backfill_postal_history_merges_every_month(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    root = str(tmp_path)
    _import(spark, folder, root, (schemas.POSTAL_TABLE,))
    before = {(r["code_postal"], r["annee"], r["mois"]): r for r in curated.read_table(spark, root, schemas.POSTAL_TABLE).collect()}
    clean = cleaning.clean_sales(analysed_partition(spark, folder))
    n = backfill.backfill_postal_history(spark, root, clean, RUN_TS)
    after = {(r["code_postal"], r["annee"], r["mois"]): r for r in curated.read_table(spark, root, schemas.POSTAL_TABLE).collect()}
    stats = {
        (r["code_postal"], r["annee_mutation"], r["mois_mutation"]): r
        for r in statistics.postal_stats_by_sale_month(clean).where("annee_mutation is not null").collect()
    }
    assert n == len(stats)
    assert set(after) == set(before) | set(stats)
    for key, row in after.items():
        if key in stats:
            s = stats[key]
            assert row["updated_at"] == RUN_TS
            assert row["prix_m2_median"] == D(str(round(s["prix_m2_median"] * 100) / 100)).quantize(D("0.01"))
            assert row["nb_transactions"] == s["nb_transactions"]
            expected_district = before[key]["arrondissement"] if key in before else s["arrondissement"]
            assert row["arrondissement"] == expected_district
        else:
            assert tuple(row) == tuple(before[key])
    # Running it again changes nothing.
    backfill.backfill_postal_history(spark, root, clean, RUN_TS)
    again = {(r["code_postal"], r["annee"], r["mois"]): tuple(r) for r in curated.read_table(spark, root, schemas.POSTAL_TABLE).collect()}
    assert again == {k: tuple(v) for k, v in after.items()}


def test_typed_sales_examples(spark):
    # Made-up raw lines covering typed conversions and values that do not fit.
    cols = schemas.RAW_COLUMNS
    base = dict.fromkeys(cols, None)
    rows = [
        dict(base, date_mutation="25/11/2024", valeur_fonciere=" 1,35E6 ", surface_reelle_bati="25,555",
             nombre_pieces_principales="3", longitude="2.3522219", latitude="48,8566"),
        dict(base, date_mutation="2024-11-25", valeur_fonciere="NaN", surface_reelle_bati="0",
             nombre_pieces_principales="3.5", longitude="1e9"),
        dict(base, date_mutation="31/02/2024", valeur_fonciere="100,005", surface_reelle_bati="3"),
    ]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
    a, b, c = typed.typed_sales(df, RUN_TS).collect()
    assert a["date_mutation"] == dt.date(2024, 11, 25) and (a["annee_mutation"], a["mois_mutation"]) == (2024, 11)
    assert a["valeur_fonciere"] == D("1350000.00") and a["surface_reelle_bati"] == D("25.56")
    assert a["nombre_pieces_principales"] == 3 and a["longitude"] == D("2.352222") and a["latitude"] == D("48.856600")
    assert a["prix_m2"] == D("52816.90")
    assert b["date_mutation"] is None and b["valeur_fonciere"] is None and b["prix_m2"] is None
    assert b["nombre_pieces_principales"] is None and b["longitude"] is None
    assert c["date_mutation"] is None and c["valeur_fonciere"] == D("100.01") and c["prix_m2"] == D("33.34")
    assert a["created_at"] == RUN_TS


_PATTERN = re.compile(DECIMAL_PATTERN.replace(r"\s", r"[ \t\n\x0b\f\r]").replace(r"\d", "[0-9]"))
pieces = st.sampled_from(["1", "0", "9", "12", ",", ".", "e", "E", "+", "-", " ", "\t", "NaN", "inf", "d", "f", "x", "1 2", "é", "_"])


def _python_parse(text):
    t = text.replace(",", ".")
    if not _PATTERN.fullmatch(t):
        return None
    v = float(t.strip(" \t\n\x0b\f\r"))
    return v if abs(v) != float("inf") else None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(pieces, max_size=8).map("".join), min_size=1, max_size=40))
def test_decimal_check_equals_the_pattern(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal_comma("t")).collect()]
    assert got == [_python_parse(t) for t in texts]


def test_decimal_examples(spark):
    texts = ["25,5", "1,35E6", " 588122,00 ", "118 223,00", "206.017,00", "NaN", "-", "", "inf", "1.", ".5", "1e999", "0x10", "1d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal_comma("t")).collect()]
    assert got == [25.5, 1350000.0, 588122.0, None, None, None, None, None, None, 1.0, 0.5, None, None, None]


def test_filter_price_keeps_strictly_above_floor(spark, data_dir):
    out = cleaning_queries.filter_price(spark, os.path.join(data_dir, "sf0.01"))
    assert out.where(F.col("price") <= 10000).count() == 0
