"""Unusual sales, resales and valuation on made-up sales, and headings of written reports."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from immostat.operators import sales
from immostat.operators.quantiles import grouped_with_quantiles
from immostat.plans import reporting, valuation
from immostat.operators import reports
from immostat.queries import sales as queries
from immostat.queries import stored

CLEAN = "date_mutation string, code_postal string, valeur_fonciere double, surface_reelle_bati double, nombre_pieces_principales string, prix_m2 double"


@pytest.mark.parametrize("final_rows", [5, 200_000])
def test_quantiles_of_a_hot_group_equal_brute_force(spark, final_rows):
    pick = random.Random(2)
    values = {"hot": [round(pick.lognormvariate(9, 1), 1) for _ in range(4000)], "one": [3.0], "same": [5.0] * 40, None: [1.0, 2.0, 4.0, 8.0]}
    df = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "k string, v double").repartition(5)
    wanted = {"low": 0.1, "q1": 0.25, "mid": 0.5, "q3": 0.75, "top": 1.0}
    got = {r.k: r for r in grouped_with_quantiles(df, ["k"], ["v"], wanted, buckets=16, final_rows=final_rows).collect()}
    assert got.keys() == values.keys()
    for k, own in values.items():
        assert [got[k][f"v_{name}"] for name in wanted] == pytest.approx(np.quantile(own, list(wanted.values())))


def test_each_sale_of_a_flat_follows_the_one_before(spark):
    flat, other = ("75011", "3", "RUE X", 40.0), ("75011", "3", "RUE X", 41.0)
    rows = [
        (*flat, "05/02/2020", 400.0), (*flat, "01/03/2019", 200.0), (*flat, "01/03/2019", 200.0), (*flat, "07/07/2021", 100.0),
        (*flat, "01/01/2021", 1.0), (*flat, "01/01/2021", 2.0),  # two prices on one date
        (*other, "01/01/2019", 9.0), ("75011", None, "RUE X", 40.0, "01/01/2010", 5.0), ("75011", "", "RUE X", 40.0, "01/01/2011", 5.0), (*flat, "2018-01-01", 5.0),
    ]
    df = spark.createDataFrame(rows * 2, "code_postal string, adresse_numero string, adresse_nom_voie string, surface_reelle_bati double, date_mutation string, valeur_fonciere double")
    got = sorted(tuple(r)[4:] for r in sales.resale_changes(df).collect())
    day = dt.date
    assert got == [(day(2019, 3, 1), 200.0, day(2020, 2, 5), 400.0, 100.0), (day(2020, 2, 5), 400.0, day(2021, 7, 7), 100.0, -75.0)]


def flats(later_factor: float = 1.0) -> list[tuple]:
    pick, rows = random.Random(4), []
    for year in range(2021, 2026):
        for i in range(300):
            code, rooms, area = f"750{i % 3 + 1:02d}", i % 4 + 1, 20.0 + i % 60
            price = area * 8000 * (1 + i % 3 / 2) * 0.95**rooms * 1.1 ** (year - 2021) * pick.uniform(0.9, 1.1)
            price *= later_factor if year == 2025 else 1
            rows.append((f"05/06/{year}", code, price, area, str(rooms), price / area))
    return rows + [("05/06/2025", "75020", 1e5, 30.0, "?", 1e5 / 30), ("05/06/2025", "75020", 1e5, 30.0, None, 1e5 / 30), ("June", "75001", 1.0, 1.0, "1", 1.0)]


def test_valuation_learns_from_earlier_sales_only(spark):
    start = dt.date(2025, 1, 1)
    values = [valuation.value_later_sales(spark.createDataFrame(flats(f), CLEAN), start).collect() for f in (1.0, 50.0)]
    first, second = (sorted((r.code_postal, r.surface_reelle_bati, r.nombre_pieces_principales or "", r.prix_estime) for r in v) for v in values)
    assert first == second and len(first) == 302 and all(r[-1] > 0 for r in first)
    errors = [abs(r.prix_estime / r.valeur_fonciere - 1) for r in values[0] if r.code_postal != "75020"]
    assert np.median(errors) < 0.15
    with pytest.raises(valuation.NoEarlierSalesError):
        valuation.value_later_sales(spark.createDataFrame(flats(), CLEAN), dt.date(2020, 1, 1))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_valuation_of_given_sales_is_close(spark, data_dir, tables):
    rows = queries.flat_valuation(spark, os.path.join(data_dir, tables)).collect()
    assert rows and all(r.prix_estime > 0 for r in rows)
    assert np.median([abs(r.prix_estime / r.valeur_fonciere - 1) for r in rows]) <= 0.25


def text_of(spark, path: str) -> list[str]:
    return [r.value for r in spark.read.text(path).collect()]


def test_written_reports_have_headings(spark, data_dir, tmp_path):
    postal = stored.postal(spark, os.path.join(data_dir, "sf0.01"))
    report = reporting.ranking_report_of(postal, (2025, 10), 22)
    report.write(str(tmp_path / "one"))
    lines = text_of(spark, str(tmp_path / "one"))
    assert "2025-10" in lines[0] and " 22 row" in lines[0] and lines[1:3] == report.header[1:] and len(lines) == 23
    ranked = reports.ranking_lines(reports.rank_every_month(postal), ("annee", "mois"))
    reporting.write_monthly_reports(ranked, postal, str(tmp_path / "all"))
    monthly = text_of(spark, str(tmp_path / "all" / "annee=2025" / "mois=10"))
    assert monthly[1:] == lines[1:] and "2025-10" in monthly[0]
    reporting.trend_report(postal.where("false").selectExpr("arrondissement", "prix_m2_median variation_pct"), (2025, 10)).write(str(tmp_path / "none"))
    assert text_of(spark, str(tmp_path / "none")) == [reports.no_reference_line((2025, 10))]
