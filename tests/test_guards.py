"""Data guards: every check that must stop a job does, with a useful message.

The small files and rows here are made up for the tests.
"""

import pytest

from immostat.config import RunParams
from immostat.operators import cleaning
from immostat.plans import analysis, landing
from immostat.sources import curated
from immostat.sources import raw_zone

RUN = RunParams.of("2025-11-20")


def test_analysis_names_every_missing_column(spark):
    df = spark.createDataFrame([("01/01/2025", "Vente")], "date_mutation string, nature_mutation string")
    with pytest.raises(cleaning.MissingColumnsError) as err:
        analysis.analyse(df, RUN)
    msg = str(err.value)
    for c in ("valeur_fonciere", "code_postal", "type_local", "surface_reelle_bati", "nombre_pieces_principales"):
        assert c in msg
    assert "date_mutation" not in msg


def test_landing_needs_the_department_column(spark, tmp_path):
    src = tmp_path / "v.txt"
    src.write_text("Date mutation|Valeur fonciere\n01/01/2025|100,00\n", encoding="utf-8")
    with pytest.raises(landing.MissingDepartmentColumnError):
        landing.land_raw(spark, str(src), str(tmp_path / "raw"), RUN)


def test_comma_file_is_read_with_commas(spark, tmp_path):
    src = tmp_path / "v.csv"
    src.write_text('"Code departement","Valeur fonciere"\n"75","1,5"\n"92","2"\n"13","3"\n', encoding="utf-8")
    landed = landing.land_raw(spark, str(src), str(tmp_path / "raw"), RUN)
    assert landed.counts == {"75": 1, "92": 1}
    rows = raw_zone.read_zone(spark, str(tmp_path / "raw"), ("code_departement", "valeur_fonciere")).collect()
    assert sorted((r["dept"], r["valeur_fonciere"]) for r in rows) == [("75", "1,5"), ("92", "2")]


def test_empty_target_keeps_its_old_partition(spark, tmp_path):
    root = str(tmp_path / "raw")
    first = tmp_path / "a.txt"
    first.write_text("Code departement|x\n75|a\n92|b\n", encoding="utf-8")
    landing.land_raw(spark, str(first), root, RUN)
    second = tmp_path / "b.txt"
    second.write_text("Code departement|x\n75|c\n", encoding="utf-8")
    landed = landing.land_raw(spark, str(second), root, RUN)
    assert landed.written == ["75"] and landed.counts["92"] == 0
    rows = raw_zone.read_zone(spark, root, ("code_departement", "x")).collect()
    assert sorted((r["dept"], r["x"]) for r in rows) == [("75", "c"), ("92", "b")]
    assert raw_zone.choose_department(["92"]) == "92"
    with pytest.raises(raw_zone.NothingLandedError):
        raw_zone.choose_department([])


def test_daily_run_fails_on_a_file_without_required_columns(spark, tmp_path):
    from immostat.plans import daily

    src = tmp_path / "v.txt"
    src.write_text("Code departement|Valeur fonciere|Code postal\n75|300000,00|75011\n", encoding="utf-8")
    wh = daily.Warehouse(str(tmp_path / "wh"))
    with pytest.raises(cleaning.MissingColumnsError) as err:
        daily.daily_run(spark, str(src), wh, RUN)
    assert "surface_reelle_bati" in str(err.value) and "type_local" in str(err.value)
    assert daily.completed_steps(spark, wh, RUN).keys() == {"land"}


def test_command_line_runs_and_resumes_the_daily_job(spark, tmp_path):
    from immostat.__main__ import main

    src = tmp_path / "v.txt"
    # Made-up sale lines for the test.
    src.write_text(
        "Date mutation|Nature mutation|Valeur fonciere|Code postal|Code departement|Type local|Surface reelle bati|Nombre pieces principales\n"
        "03/01/2025|Vente|500000,00|75001|75|Appartement|50|2\n"
        "04/01/2025|Vente|360000,00|75011|75|Appartement|30|1\n",
        encoding="utf-8",
    )
    args = ["daily", "--source", str(src), "--warehouse", str(tmp_path / "wh"), "--run-date", "2026-01-15"]
    first = main(args + ["--stop-after", "publish"], spark=spark)
    assert first["ran"] == ["land", "publish"] and first["details"]["publish"]["n_written"] == 3
    second = main(args, spark=spark)
    assert second["skipped"] == ["land", "publish"] and second["ran"] == ["ranking_report", "trend_analysis"]


def test_command_line_lands_a_folder_of_archives(spark, tmp_path):
    import io
    import zipfile

    from immostat.__main__ import main

    # A made-up archive for the test: one text member of 40 sale lines.
    lines = ["Date mutation|Code departement|Valeur fonciere"] + [f"01/02/2025|75|{100000 + i},00" for i in range(40)]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("ventes.txt", "\n".join(lines) + "\n")
    folder = tmp_path / "zips"
    folder.mkdir()
    (folder / "a.zip").write_bytes(buf.getvalue())
    out = main(["land-archives", "--archives", str(folder), "--zone", str(tmp_path / "zone"), "--run-date", "2025-11-20"], spark=spark)
    assert (out["lines"], out["rejected"]) == (40, 0)


def test_corrected_file_is_computed_anew(spark, tmp_path):
    """A second run skips every step; after a price in the made-up file is corrected, none."""
    from immostat.plans import daily

    source, wh = tmp_path / "ventes.txt", daily.Warehouse(str(tmp_path / "wh"))
    header = "date_mutation|nature_mutation|valeur_fonciere|code_postal|nom_commune|code_departement|type_local|surface_reelle_bati|nombre_pieces_principales"

    def median(price: int):
        source.write_text(f"{header}\n02/11/2025|Vente|{price},00|75011|Paris|75|Appartement|50,0|2\n")
        first = daily.daily_run(spark, str(source), wh, RUN)
        again = daily.daily_run(spark, str(source), wh, RUN)
        assert first.ran == again.skipped == list(daily.STEPS)
        rows = curated.read_table(spark, wh.tables, "prix_m2_arrondissement").collect()
        return [float(r.prix_m2_median) for r in rows]

    assert median(500_000) == [10_000.0]
    assert median(600_000) == [12_000.0]
