"""Archives, catalogues, delimited files and header names."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from immostat.config import RunParams
from immostat.functions import normalize_name_col
from immostat.plans import landing
from immostat.sources import archives as arch
from immostat.sources import catalog, delimited
from immostat.sources.delimited import SURPLUS_LINE, normalize_headers, scan_delimited, scan_lines_with, write_delimited

RUN = RunParams.of("2025-11-20")
HEADER = "Date mutation|Nature mutation|Valeur foncière|Code postal|Code departement|Type local|Surface réelle bâti|Nombre pieces principales"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _sales_text(n_lines, dept="75"):
    # Sale lines made up for the test.
    lines = [HEADER] + [f"0{i % 9 + 1}/01/2025|Vente|{300000 + i},00|75011|{dept}|Appartement|40|2" for i in range(n_lines)]
    return ("\n".join(lines) + "\n").encode("utf-8")


def _padded(data: bytes, size: int) -> bytes:
    # Fill the text up to an exact byte size with one trailing line.
    extra = size - len(data)
    assert extra >= 2
    return data + (b"x" * (extra - 1)) + b"\n"


def _archives(spark):
    # Archives made up for the test: one good, one without a text member, one
    # too small, one with an upper-case padded header, one for department 92.
    big = _padded(_sales_text(5), 1000)
    rows = [
        ("a/ok.zip", dt.datetime(2025, 1, 1), _zip([("notes.pdf", b"%PDF"), ("A.TXT", big), ("b.txt", _sales_text(2))])),
        ("a/csv_only.zip", dt.datetime(2025, 1, 2), _zip([("sales.csv", _sales_text(20))])),
        ("a/small.zip", dt.datetime(2025, 1, 3), _zip([("sales.txt", _padded(_sales_text(1), 999))])),
        ("a/upper.zip", dt.datetime(2025, 1, 4), _zip([("v.txt", _padded(_sales_text(3).replace(b"Code departement", b" CODE DEPARTEMENT "), 1200))])),
        ("a/92.zip", dt.datetime(2025, 1, 5), _zip([("v.txt", _padded(_sales_text(30, "92"), 3000))])),
    ]
    data = [(p, t, len(c), c) for p, t, c in rows]
    return spark.createDataFrame(data, "path string, modification_time timestamp_ntz, length long, content binary")


def test_text_member_lines_and_size_check(spark):
    a = _archives(spark)
    members = {r["path"]: r for r in arch.size_check(arch.text_members(a)).collect()}
    assert members["a/ok.zip"]["member"] == "A.TXT" and members["a/ok.zip"]["size"] == 1000 and members["a/ok.zip"]["ok"]
    assert members["a/small.zip"]["size"] == 999 and not members["a/small.zip"]["ok"]
    assert "a/csv_only.zip" not in members
    lines = arch.archive_lines(a).where(F.col("path") == "a/ok.zip").orderBy("line_no").collect()
    assert lines[0]["line"] == HEADER and lines[0]["line_no"] == 1
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    assert sum(len(r["line"].encode()) + 1 for r in lines) == 1000
    assert [r["path"] for r in arch.archives_without_text(a).collect()] == ["a/csv_only.zip"]


def test_header_fields_and_required_columns(spark):
    a = _archives(spark)
    lines = arch.archive_lines(a)
    heads = sorted(tuple(r) for r in arch.header_lines(a).collect())
    assert heads == sorted(tuple(r) for r in lines.where("line_no = 1").collect())
    names = {(r["path"], r["position"]): r["name"] for r in arch.header_fields(lines).collect()}
    assert names[("a/ok.zip", 3)] == "valeur_fonciere"
    assert names[("a/upper.zip", 5)] == "code_departement"
    req = {r["path"]: r for r in arch.required_columns_check(lines).collect()}
    assert req["a/ok.zip"]["ok"] and req["a/ok.zip"]["missing"] == []


def test_land_archives_rows_and_rejections(spark, tmp_path):
    a = _archives(spark)
    root = str(tmp_path / "zone")
    out = landing.land_archives(a, root, RUN)
    reasons = {r["path"]: r["reason"] for r in out.rejected.collect()}
    assert set(reasons) == {"a/csv_only.zip", "a/small.zip", "a/upper.zip"}
    rows = landing.read_archive_zone(spark, root)
    per_path = {r["path"]: r["count"] for r in rows.groupBy("path").count().collect()}
    # ok.zip: 5 sales lines plus the filler line, whose department is not a target.
    assert per_path == {"a/ok.zip": 5, "a/92.zip": 30}
    r = rows.where("path = 'a/ok.zip' and line_no = 2").first()
    assert (r["annee"], r["dept"], r["valeur_fonciere"], r["code_departement"]) == (2025, "75", "300000,00", "75")
    assert out.n_lines == 35


def test_archive_report_agrees_with_landing(spark, tmp_path):
    a = _archives(spark)
    report = {r["path"]: r for r in landing.archive_report(a, RUN).collect()}
    assert set(report) == {"a/ok.zip", "a/csv_only.zip", "a/small.zip", "a/upper.zip", "a/92.zip"}
    ok = report["a/ok.zip"]
    assert (ok["member"], ok["size"], ok["data_lines"], ok["lines_landed"], ok["reason"]) == ("A.TXT", 1000, 6, 5, None)
    assert report["a/csv_only.zip"]["member"] is None and report["a/csv_only.zip"]["reason"] is not None
    assert report["a/small.zip"]["lines_landed"] == 0 and report["a/small.zip"]["reason"] is not None
    assert report["a/92.zip"]["lines_landed"] == 30
    root = str(tmp_path / "zone")
    landed = landing.land_archives(a, root, RUN)
    assert sum(r["lines_landed"] for r in report.values()) == landed.n_lines


CATALOGUE = [
    ("Sales 2024", "a.zip"),
    ("Sales v2 2024", "b.zip"),
    ("Sales 2025", "c.zip"),
    ("Sales 2026", ""),
    ("Sales 2026 S1", "d.zip"),
    ("Notice", "e.pdf"),
]


def _catalogues(spark):
    # Catalogues made up for the test, with empty, NULL and partial entries.
    return spark.createDataFrame(
        [("ds", [{"title": t, "url": u} for t, u in CATALOGUE]), ("empty", []), ("none", None),
         ("nulls", [{"title": None, "url": "x.zip"}, {"title": "Ventes 2030", "url": None}])],
        "dataset string, resources array<struct<title: string, url: string>>",
    )


@pytest.mark.parametrize("year,url", [(2024, "b.zip"), (2025, "c.zip"), (2026, "c.zip")])
def test_catalog_pick(spark, year, url):
    picks = {r["dataset"]: (r["url"], r["year"]) for r in catalog.catalog_pick(_catalogues(spark), year).collect()}
    assert picks == {"ds": (url, 2025 if url == "c.zip" else 2024)}


def test_catalog_scan_positions_and_reports(spark):
    c = _catalogues(spark)
    rows = {(r["dataset"], r["pos"]): r["url"] for r in catalog.catalog_scan(c).collect()}
    assert ("ds", 3) not in rows and rows[("ds", 4)] == "d.zip" and rows[("nulls", 0)] == "x.zip"
    assert {r["dataset"] for r in catalog.empty_catalogues(c).collect()} == {"empty", "none"}
    assert {r["dataset"] for r in catalog.catalogues_without_pick(c, 2025).collect()} == {"empty", "none", "nulls"}


def test_delimited_round_trip_keeps_text(spark, tmp_path):
    # Made-up values chosen to exercise quoting, blanks and the separator.
    rows = [(" 253636,00 ", 'AV "DU | PONT"', "NaN", None, "Vente "), ("", "x", "1,35E6", "01000", "é")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    for sep, quote_all in (("|", False), (",", True)):
        path = str(tmp_path / f"f{sep == '|'}")
        write_delimited(df, path, sep=sep, quote_all=quote_all)
        back = sorted((tuple(r) for r in scan_delimited(spark, path).collect()), key=str)
        want = sorted((tuple(None if v == "" else v for v in r) for r in rows), key=str)
        assert back == want


def test_compressed_delimited_files_read_the_same(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "COMPRESSED_LINES", 100)
    df = spark.range(0, 1000, 1, 2).selectExpr("concat('0', id) AS a", "'AV \"DU | PONT\"' AS b")
    write_delimited(df, str(tmp_path / "f"), compression="lz4")
    assert len(list((tmp_path / "f").glob("part-*.lz4"))) == 10
    assert sorted(scan_delimited(spark, str(tmp_path / "f")).collect()) == sorted(df.collect())


def test_only_lines_that_may_be_wanted_are_taken_apart(spark, tmp_path):
    # Made-up lines; the wanted code stands first, last, in quotes, beside quotes and inside other values.
    lines = ["75|a|1", "b|c|75", 'd|"75"|2', '"e|f"|75|3', "75", "13|75001|4", "13|g|5", "13|h|6|7", "|75|"]
    (tmp_path / "f.txt").write_text("Département|Nom de la voie|N°\n" + "\n".join(lines) + "\n")
    read = scan_lines_with(spark, str(tmp_path / "f.txt"), ("75", "92"))
    assert read.columns == ["Département", "Nom de la voie", "N°", SURPLUS_LINE]
    assert {tuple(r) for r in read.collect()} == {
        ("75", "a", "1", None), ("b", "c", "75", None), ("d", "75", "2", None), ("e|f", "75", "3", None),
        ("75", None, None, None), ("13", "h", "6", "13|h|6|7"), (None, "75", None, None),
    }


def test_header_names(spark):
    names = {
        " CODE DEPARTEMENT ": "code_departement",
        "Valeur foncière": "valeur_fonciere",
        "Surface re\u0301elle ba\u0302ti": "surface_reelle_bati",
        "N° de l'œuvre": "n°_de_l'œuvre",
        "": "",
    }
    df = spark.createDataFrame([(n,) for n in names], "h string")
    assert [r[0] for r in df.select(normalize_name_col("h")).collect()] == list(names.values())
    renamed = normalize_headers(spark.createDataFrame([(1, 2)], ["Valeur foncière", " Code postal"]))
    assert renamed.columns == ["valeur_fonciere", "code_postal"]


def test_binary_file_folder_lands_like_the_table(spark, tmp_path):
    a = _archives(spark)
    folder = tmp_path / "zips"
    for r in a.collect():
        target = folder / r["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(r["content"]))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(str(folder))
    out = landing.land_archives(files, str(tmp_path / "zone"), RUN)
    assert out.n_lines == 35
    assert len(out.rejected.collect()) == 3


def test_byte_order_mark_is_not_part_of_the_header(spark):
    # A made-up archive whose text member starts with a UTF-8 byte-order mark.
    content = _zip([("v.txt", b"\xef\xbb\xbf" + _sales_text(2))])
    a = spark.createDataFrame([("a/bom.zip", content)], "path string, content binary")
    first = arch.archive_lines(a).where("line_no = 1").first()["line"]
    assert first == HEADER
    assert arch.header_lines(a).first()["line"] == HEADER


def _text_zip(content: bytes) -> bytes:
    return _zip([("ventes.txt", content)])


def _sales(n: int) -> bytes:
    # Made-up sale lines.
    return "\n".join(["Code departement|Code postal", *[f"75|750{i % 20 + 1:02d}" for i in range(n)]]).encode()


def test_landings_keep_other_archives_and_list_faulty_ones(spark, tmp_path):
    """The damaged, empty and wrongly encoded archives are made up."""
    whole = _text_zip(_sales(9000))
    damaged = bytearray(whole)
    damaged[len(whole) // 2] ^= 0xFF
    wrong = _text_zip(_sales(300) + "\n75|é".encode("latin-1"))
    run = RunParams.of("2025-11-20", "2025-11-20 06:00:00")
    root = str(tmp_path / "zone")
    landed = {}
    for name, content in {"good": whole, "second": _text_zip(_sales(400))}.items():
        rows = [(f"{name}.zip", content), ("bad.zip", bytes(damaged)), ("empty.zip", _text_zip(b"")), ("latin.zip", wrong)]
        got = landing.land_archives(spark.createDataFrame(rows, "path string, content binary"), root, run)
        landed[name] = got.n_lines
        assert {r.path for r in got.rejected.collect()} == {"bad.zip", "empty.zip", "latin.zip"}
    assert landed == {"good": 9000, "second": 400}
    zone = landing.read_archive_zone(spark, root).groupBy("path").count().collect()
    assert {r.path: r["count"] for r in zone} == {"good.zip": 9000, "second.zip": 400}


def test_archives_are_unzipped_in_several_tasks(spark):
    rows = [(f"{i}.zip", _text_zip(_sales(50))) for i in range(12)]
    lines = arch.archive_lines(spark.createDataFrame(rows, "path string, content binary").coalesce(1))
    assert lines.select(F.spark_partition_id()).distinct().count() > 1
