"""Landing corrected archives, catalogued files and broken lines, and the daily job from ZIP files.

All archives, catalogues and sale lines here are made up.
"""

import datetime as dt
import io
import zipfile

import pytest

from immostat.config import RunParams
from immostat.operators.numbering import numbered
from immostat.plans import daily, landing
from immostat.plans.catalogues import land_catalogues
from immostat.sources import curated, raw_zone
from immostat.sources.archives import archive_files, archive_lines, spread

RUN = RunParams.of("2025-11-20")
COLUMNS = ["Date mutation", "Nature mutation", "Valeur fonciere", "Code postal", "Code departement", "Type local", "Surface reelle bati", "Nombre pieces principales"]


def sales(n: int, dept: str = "75", seed: int = 0, columns: list[str] = COLUMNS) -> str:
    lines = []
    for i in range(n):
        row = dict(zip(COLUMNS, ["03/01/2025", "Vente", f"{300_000 + 1000 * (i * 7 + seed) % 90_000},00", f"{dept}0{i % 20 + 1:02d}", dept, "Appartement", str(20 + i % 50), "2"], strict=True))
        lines.append("|".join(row[c] for c in columns))
    return "\n".join(["|".join(columns), *lines]) + "\n"


def zipped(text: str, name: str = "ventes.txt") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(name, text)
    return out.getvalue()


def table(spark, archives: dict[str, str]):
    rows = [(path, dt.datetime(2025, 1, 1), len(text), zipped(text)) for path, text in archives.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def lines_by(spark, root: str) -> dict:
    return {(r.path, r.dept): r["count"] for r in landing.read_archive_zone(spark, root).groupBy("path", "dept").count().collect()}


def test_a_corrected_archive_replaces_all_its_lines(spark, tmp_path):
    root = str(tmp_path / "zone")
    both = sales(20) + sales(20, "92").split("\n", 1)[1]
    landing.land_archives(table(spark, {"a.zip": both, "b.zip": both, "c.zip": both}), root, RUN)
    corrected = table(spark, {"a.zip": sales(30), "b.zip": "too short"})
    for _ in range(2):  # a repeated delivery changes nothing
        out = landing.land_archives(corrected, root, RUN)
        assert [r.path for r in out.rejected.collect()] == ["b.zip"]
        assert lines_by(spark, root) == {("a.zip", "75"): 30, ("c.zip", "75"): 20, ("c.zip", "92"): 20}
    with pytest.raises(landing.NoArchiveLinesError):
        landing.land_archives(table(spark, {"a.zip": "too short"}), root, RUN)
    assert lines_by(spark, root) == {("c.zip", "75"): 20, ("c.zip", "92"): 20}
    landing.land_archives(corrected, root, RUN)
    assert lines_by(spark, root)["a.zip", "75"] == 30


def test_archives_are_read_from_their_files(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for name in ("a.ZIP", "sub/b.zip"):
        (tmp_path / name).write_bytes(zipped(sales(25)))
    (tmp_path / "notes.txt").write_text("x")
    files = archive_files(spark, str(tmp_path))
    assert "content" not in files.columns and files.count() == 2
    assert archive_lines(files).count() == 52


def stored_tables(spark, wh) -> list:
    drop = {"prix_m2_arrondissement": (), "stats_marche": ()}
    return [sorted(map(tuple, curated.read_table(spark, wh.tables, name).drop(*d).collect()), key=str) for name, d in drop.items()]


def test_daily_run_from_archives_equals_one_from_text(spark, tmp_path):
    """One archive lacks a column of the analysis, another the department."""
    lacking = [c for c in COLUMNS if c != "Surface reelle bati"]
    archives = {"a.zip": sales(60), "b.zip": sales(40, seed=3), "c.zip": sales(50, columns=lacking), "d.zip": sales(50, columns=COLUMNS[:4])}
    wh, plain = daily.Warehouse(str(tmp_path / "zipped")), daily.Warehouse(str(tmp_path / "plain"))
    result = daily.daily_run(spark, table(spark, archives), wh, RUN)
    (tmp_path / "v.txt").write_text(archives["a.zip"] + archives["b.zip"].split("\n", 1)[1])
    daily.daily_run(spark, str(tmp_path / "v.txt"), plain, RUN)
    assert stored_tables(spark, wh) == stored_tables(spark, plain)
    outcome = landing.landed_archives(spark, wh.archives, result.details["land"]["landing"]).collect()
    assert {r.path: r.missing for r in outcome if r.reason is None and r.missing} == {"c.zip": ["surface_reelle_bati"]}
    assert [r.path for r in outcome if r.reason] == ["d.zip"]
    assert daily.daily_run(spark, table(spark, archives), wh, RUN).skipped == list(daily.STEPS)
    (tmp_path / "zips").mkdir()
    for name, text in archives.items():
        (tmp_path / "zips" / name).write_bytes(zipped(text))
    files = daily.Warehouse(str(tmp_path / "files"))
    daily.daily_run(spark, str(tmp_path / "zips"), files, RUN)
    assert stored_tables(spark, files) == stored_tables(spark, plain)


def test_lines_with_surplus_fields_are_set_aside(spark, tmp_path):
    source = tmp_path / "v.txt"
    bad = ['75|PAS|DU|LAC', '92|"a|b"|c|d ', '13|x|y|z|']
    source.write_text("\n".join(["Code departement|Rue|Ville", '75|"PAS|DU"|Paris', *bad, "75|short", "92||x"]) + "\n")
    landed = landing.land_raw(spark, str(source), str(tmp_path / "raw"), RUN)
    assert landed.n_malformed == 3 and landed.counts == {"75": 2, "92": 1}
    assert {tuple(r) for r in landed.malformed.collect()} == {(bad[0], 4), (bad[1], 4), (bad[2], 5)}
    rows = raw_zone.read_zone(spark, str(tmp_path / "raw"), ("code_departement", "rue", "ville")).collect()
    assert {(r.rue, r.ville) for r in rows} == {("PAS|DU", "Paris"), ("short", None), (None, "x")}


def test_every_catalogue_has_lines_or_a_reason(spark, tmp_path):
    files = {"good": sales(30), "small": "x", "elsewhere": sales(30, "13")}
    catalogues = [(name, [{"title": "Ventes 2025", "url": name}]) for name in [*files, "lost"]] + [("empty", []), ("none", None)]
    stored = spark.createDataFrame([(name, f"{name}.zip") for name in files], "url string, path string")
    archives = table(spark, {f"{name}.zip": text for name, text in files.items()} | {"unused.zip": sales(30)})
    catalogues = spark.createDataFrame(catalogues, "dataset string, resources array<struct<title: string, url: string>>")
    out = land_catalogues(catalogues, stored, archives, str(tmp_path / "zone"), RUN)
    assert {(r.dataset, r.url, r.year, r.path) for r in out.lines.collect()} == {("good", "good", 2025, "good.zip")} and out.lines.count() == 30
    reasons = {r.dataset: r.reason for r in out.left_out.collect()}
    assert reasons.pop("small").startswith("file rejected: ")
    assert reasons == {"elsewhere": "no line of a target department", "lost": "no stored file", "empty": "no usable resource", "none": "no usable resource"}


def test_rows_are_numbered_across_tasks(spark):
    names = [f"n{i * 37 % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(n, "x") for n in names], "name string, place string").repartition(7)
    assert [r.name for r in numbered(df, "name", "rank").orderBy("rank").collect()] == sorted(names)
    assert {r["rank"] for r in numbered(df, "name", "rank").collect()} == set(range(1, 1001))


def test_few_archives_are_dealt_over_few_tasks(spark):
    """A stream lands many small batches, so one of two archives must not start a task for every shuffle partition."""
    two = spark.createDataFrame([("a.zip", b""), ("b.zip", b"")], "path string, content binary")
    assert spread(two).rdd.getNumPartitions() == 4
    assert spread(two.limit(0)).count() == 0
