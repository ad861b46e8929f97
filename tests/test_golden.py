"""End-to-end run on a small hand-checked sales file (run date 2026-01-15).

The 18 lines are made up for the test: the first seven are kept by cleaning
(both area bounds, a float-like postal code, a rounding tie and a repeated
line); each later line breaks one rule.
"""

import datetime as dt
import decimal

import pytest

from immostat import schemas
from immostat.config import RunParams
from immostat.operators import trends
from immostat.plans import analysis, daily, landing, publishing, reporting
from immostat.sources import curated, raw_zone

GOLDEN = """Date mutation|Nature mutation|Valeur foncière|Code postal|Code departement|Type local|Surface réelle bâti|Nombre pieces principales
03/01/2025|Vente|500000,00|75001|75|Appartement|50|2
04/01/2025|Vente|360000,00|75001|75|Appartement|30|1
05/02/2025|Vente|153000,00|75001.0|75|Appartement|9|1
06/02/2025|Vente|5500000,00|75016|75|Appartement|500|9
07/03/2025|Vente|800010,00|75116|75|Appartement|80|3
08/03/2025|Vente|204000,00|75019|75|Appartement|25,5|1
08/03/2025|Vente|204000,00|75019|75|Appartement|25,5|1
09/04/2025|Vente|10000,00|75019|75|Appartement|20|1
10/04/2025|Vente|90000,00|75019|75|Appartement|8,99|1
11/04/2025|Vente|6000000,00|75016|75|Appartement|501|9
12/05/2025|Vente|900000,00|75020|75|Maison|90|4
13/05/2025|Vente terrain a batir|400000,00|75020|75|Appartement|40|2
14/05/2025|Vente|1 200 000,00|75008|75|Appartement|100|4
15/06/2025|Vente|NaN|75008|75|Appartement|100|4
16/06/2025|Vente|300000,00||75|Appartement|30|1
17/06/2025|Vente|300000,00|75021|75|Appartement|30|1
18/07/2025|Vente|420000,00|92100|92|Appartement|60|3
19/07/2025|Vente|150000,00|01000|01|Appartement|70|3
"""

RUN = RunParams.of("2026-01-15", "2026-01-15 06:00:00")
D = decimal.Decimal


def _source(tmp_path, text=GOLDEN, name="ventes.txt"):
    p = tmp_path / name
    p.write_text(text, encoding="utf-8")
    return str(p)


def _seed_postal(spark, root, rows):
    """Stored postal rows (code, district, year, month, median), made up for the test."""
    data = [
        (c, a, y, m, None, D(str(med)), None, None, 1, None, dt.datetime(2025, 12, 1, 6))
        for c, a, y, m, med in rows
    ]
    curated.write_table(spark.createDataFrame(data, schemas.POSTAL_SCHEMA), root, schemas.POSTAL_TABLE)


def _seed_market(spark, root, periods):
    data = [(y, m, 1, None, None, None, None, 5, 6, D("1.00"), D("-1.00"), D("0.50"), None, dt.datetime(2025, 12, 1, 6)) for y, m in periods]
    curated.write_table(spark.createDataFrame(data, schemas.MARKET_SCHEMA), root, schemas.MARKET_TABLE)


DEC_SEED = [("75001", 1, 2025, 12, 10000), ("75016", 16, 2025, 12, 10000), ("75116", 16, 2025, 12, 12500), ("75020", 20, 2025, 12, 9000)]


def test_landing_counts_and_partitions(spark, tmp_path):
    root = str(tmp_path / "raw")
    landed = landing.land_raw(spark, _source(tmp_path), root, RUN)
    assert landed.counts == {"75": 16, "92": 1}
    assert landed.written == ["75", "92"]
    zone = raw_zone.read_zone(spark, root, tuple(c for c in raw_zone.read_zone(spark, root).columns if c not in ("annee", "dept")))
    assert {(r["annee"], r["dept"]) for r in zone.select("annee", "dept").distinct().collect()} == {(2026, "75"), (2026, "92")}


def test_statistics_publish_rank_and_trend(spark, tmp_path):
    wh = daily.Warehouse(str(tmp_path / "wh"))
    _seed_postal(spark, wh.tables, DEC_SEED)
    _seed_market(spark, wh.tables, [(2025, 12)])
    landed = landing.land_raw(spark, _source(tmp_path), wh.raw, RUN)
    part = raw_zone.scan_partition(spark, wh.raw, RUN.year, landed.written)
    res = analysis.analyse(part, RUN)
    assert (res.rows_in, res.rows_out) == (16, 7)

    postal = {r["code_postal"]: r.asDict() for r in res.postal.collect()}
    assert set(postal) == {"75001", "75016", "75116", "75019"}
    assert postal["75001"]["prix_m2_moyen"] == 13000.0 and postal["75001"]["prix_m2_median"] == 12000.0
    assert postal["75001"]["prix_m2_min"] == 10000.0 and postal["75001"]["prix_m2_max"] == 17000.0
    assert postal["75001"]["nb_transactions"] == 3 and postal["75001"]["surface_moyenne"] == 29.67
    assert postal["75116"]["prix_m2_median"] == 10000.12 and postal["75116"]["arrondissement"] == 16
    assert postal["75019"]["nb_transactions"] == 2 and postal["75019"]["surface_moyenne"] == 25.5
    assert postal["75016"]["surface_moyenne"] == 500.0

    m = res.market.first()
    assert (m["nb_transactions_total"], m["prix_m2_median_paris"], m["prix_m2_moyen_paris"]) == (7, 10000.12, 10857.16)
    assert (m["arrdt_plus_cher"], m["arrdt_moins_cher"], m["surface_mediane"]) == (1, 19, 30.0)

    n = publishing.publish(spark, wh.tables, res.postal, res.market, RUN)
    assert n == 5
    rep = reporting.ranking_report(spark, wh.tables, RUN.period, n)
    assert "2026-01" in rep.header[0] and "5" in rep.header[0] and len(rep.header) == 3
    lines = [r["line"] for r in rep.lines.orderBy("position").collect()]
    assert [int(ln.split("|")[0]) for ln in lines] == [1, 16, 16, 19]
    assert lines[0] == f"{1:>13} | {12000.0:>15.2f} | {13000.0:>14.2f} | {3:>11} | {29.67:>14.2f}"

    tr = reporting.trend_analysis(spark, wh.tables, RUN.period)
    pairs = sorted((r["arrondissement"], float(r["prix_m2_median_courant"]), float(r["prix_m2_median_precedent"]), float(r["variation_pct"])) for r in tr.pairs.collect())
    assert pairs == sorted([(1, 12000.0, 10000.0, 20.0), (16, 11000.0, 10000.0, 10.0), (16, 10000.12, 10000.0, 0.0),
                            (16, 11000.0, 12500.0, -12.0), (16, 10000.12, 12500.0, -20.0)])
    market = {(r["annee"], r["mois"]): r for r in curated.read_table(spark, wh.tables, schemas.MARKET_TABLE).collect()}
    jan = market[(2026, 1)]
    assert (jan["arrdt_plus_hausse"], jan["variation_max_pct"], jan["arrdt_plus_baisse"], jan["variation_min_pct"]) == (1, D("20.00"), 16, D("-20.00"))
    assert jan["tendance_moyenne_pct"] == D("-0.40")
    assert jan["date_calcul"] == dt.datetime(2026, 1, 15, 6, 0)
    # The seeded month is untouched.
    assert market[(2025, 12)]["arrdt_plus_hausse"] == 5
    trend_lines = [r["line"] for r in tr.report.lines.orderBy("position").collect()]
    assert trend_lines[0] == f"{1:>13} | {10000.0:>10.2f} | {12000.0:>10.2f} | {20.0:>10.2f}"

    # Publishing again after the trend step keeps the trend columns.
    publishing.publish(spark, wh.tables, res.postal, res.market, RUN)
    again = {(r["annee"], r["mois"]): r for r in curated.read_table(spark, wh.tables, schemas.MARKET_TABLE).collect()}
    assert again[(2026, 1)]["tendance_moyenne_pct"] == D("-0.40")

    # A rerun without the 75019 lines leaves the stored 75019 row alone.
    without = "\n".join(ln for ln in GOLDEN.splitlines() if "|75019|" not in ln) + "\n"
    landed2 = landing.land_raw(spark, _source(tmp_path, without, "v2.txt"), wh.raw, RUN)
    res2 = analysis.analyse(raw_zone.scan_partition(spark, wh.raw, RUN.year, landed2.written), RUN)
    publishing.publish(spark, wh.tables, res2.postal, res2.market, RUN)
    codes = {r["code_postal"] for r in curated.read_table(spark, wh.tables, schemas.POSTAL_TABLE).where("annee = 2026").collect()}
    assert "75019" in codes


def test_only_department_92_gives_empty_market_row(spark, tmp_path):
    wh = daily.Warehouse(str(tmp_path / "wh"))
    header, *rows = GOLDEN.splitlines()
    text = "\n".join([header] + [r for r in rows if "|92|" in r]) + "\n"
    landed = landing.land_raw(spark, _source(tmp_path, text), wh.raw, RUN)
    assert landed.written == ["92"]
    res = analysis.analyse(raw_zone.scan_partition(spark, wh.raw, RUN.year, landed.written), RUN)
    assert res.postal.count() == 0
    m = res.market.first()
    assert m["nb_transactions_total"] == 0 and m["prix_m2_median_paris"] is None and m["arrdt_plus_cher"] is None
    assert publishing.publish(spark, wh.tables, res.postal, res.market, RUN) == 1


def test_only_department_01_lands_nothing(spark, tmp_path):
    header, *rows = GOLDEN.splitlines()
    text = "\n".join([header] + [r for r in rows if "|01|" in r]) + "\n"
    with pytest.raises(raw_zone.NothingLandedError):
        landing.land_raw(spark, _source(tmp_path, text), str(tmp_path / "raw"), RUN)


def test_missing_previous_month_resets_trend(spark, tmp_path):
    wh = daily.Warehouse(str(tmp_path / "wh"))
    _seed_postal(spark, wh.tables, [("75001", 1, 2025, 11, 10000), ("75001", 1, 2026, 1, 12000)])
    _seed_market(spark, wh.tables, [(2026, 1)])
    tr = reporting.trend_analysis(spark, wh.tables, (2026, 1))
    assert tr.pairs.count() == 0
    assert len(tr.report.header) == 1 and "2025-12" in tr.report.header[0]
    row = curated.read_table(spark, wh.tables, schemas.MARKET_TABLE).first()
    assert all(row[c] is None for c in schemas.TREND_COLUMNS)
    assert row["date_calcul"] == dt.datetime(2025, 12, 1, 6)


def test_zero_previous_median_and_rounding_halves(spark, tmp_path):
    rows = [
        ("75001", 1, 2025, 12, "8000.00"), ("75001", 1, 2026, 1, "8000.40"),
        ("75002", 2, 2025, 12, "8000.00"), ("75002", 2, 2026, 1, "7999.60"),
        ("75003", 3, 2025, 12, "0.00"), ("75003", 3, 2026, 1, "100.00"),
    ]
    df = spark.createDataFrame(
        [(c, a, y, m, D(v)) for c, a, y, m, v in rows],
        "code_postal string, arrondissement int, annee int, mois int, prix_m2_median decimal(10,2)",
    )
    pairs = trends.month_over_month(df, (2026, 1))
    got = {r["arrondissement"]: r["variation_pct"] for r in pairs.collect()}
    assert got == {1: D("0.01"), 2: D("-0.01"), 3: None}
    first = trends.sort_trend(pairs).where("position = 1").first()
    assert first["arrondissement"] == 3
    s = trends.trend_summary(pairs).first()
    assert (s["arrdt_plus_hausse"], s["arrdt_plus_baisse"], s["tendance_moyenne_pct"]) == (1, 2, D("0.00"))


def test_daily_run_resumes_to_the_same_tables(spark, tmp_path):
    def setup(name):
        wh = daily.Warehouse(str(tmp_path / name))
        _seed_postal(spark, wh.tables, DEC_SEED)
        _seed_market(spark, wh.tables, [(2025, 12)])
        return wh

    src = _source(tmp_path)
    once, twice = setup("once"), setup("twice")
    daily.daily_run(spark, src, once, RUN)
    first = daily.daily_run(spark, src, twice, RUN, stop_after="publish")
    assert first.ran == ["land", "publish"]
    second = daily.daily_run(spark, src, twice, RUN)
    assert second.skipped == ["land", "publish"] and second.ran == ["ranking_report", "trend_analysis"]
    third = daily.daily_run(spark, src, twice, RUN)
    assert third.ran == []
    for name in (schemas.POSTAL_TABLE, schemas.MARKET_TABLE):
        a = sorted(tuple(r) for r in curated.read_table(spark, once.tables, name).collect())
        b = sorted(tuple(r) for r in curated.read_table(spark, twice.tables, name).collect())
        assert a == b
    report = spark.read.text(second.details["ranking_report"]["path"]).collect()
    assert len(report) == 3 + 4
