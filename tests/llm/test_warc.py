"""WARC archives written, read and checked, on made-up pages."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from immostat.llm import warc

PAGES = [
    (1, "http://a.example/x y", "<p>same</p>", 0),
    (2, None, "<p>same</p>", 0),
    (3, "http://b.example/", None, 0),
    (4, "http://b.example/<4>", "", 0),
    (5, "http://c.example/", "é語" * 50_000, 0),
    (6, "http://c.example/6", "HTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\n\r\n", 0),
]


@pytest.fixture()
def archive(spark, tmp_path):
    warc.register(spark)
    path = str(tmp_path / "archive")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, payload int").repartition(3)
    warc.page_records(pages).write.format("warc").mode("append").save(path)
    return path


def test_pages_come_back_whole(spark, archive):
    read = spark.read.format("warc").load(archive)
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.checked(read).collect()}
    latest = {html or "": i for i, _, html, _ in PAGES}
    for i, url, html, _ in PAGES:
        payload, first = (html or "").encode(), latest[html or ""]
        r = found[i]
        assert r.intact
        assert (r.target_uri, r.payload_length) == (url, len(payload))
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"urn:page:{first}"))
    texts = {r.record_id: bytes(r.payload).decode() for r in read.where("record_type = 'response'").collect()}
    assert texts == {f"urn:page:{i}": text for text, i in latest.items()}


def test_records_have_the_mandatory_headers(archive):
    for file in Path(archive).glob("*.warc.gz"):
        for part in gzip.decompress(file.read_bytes()).split(b"WARC/1.1\r\nWARC-Record-ID: ")[1:]:
            head = part.partition(b"\r\n\r\n")[0]
            assert head.startswith(b"<urn:page:")
            assert b"\r\nWARC-Date: 2" in head
            assert (b"WARC-Type: revisit" in head) == (b"WARC-Profile: http" in head)


def test_a_changed_payload_is_reported(spark, tmp_path):
    warc.register(spark)
    path = str(tmp_path / "changed")
    records = warc.page_records(spark.createDataFrame(PAGES, "page_id long, url string, html string, n int"))
    # Deliberately corrupted for this test: the text changes after its digest was taken.
    changed = F.when(F.col("record_id") == "urn:page:5", F.lit(b"other")).otherwise(F.col("payload"))
    records.withColumn("payload", changed).write.format("warc").mode("append").save(path)
    assert [r.record_id for r in warc.checked(spark.read.format("warc").load(path)).where("not intact").collect()] == ["urn:page:5"]


def test_empty_table(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.page_records(pages).write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0
