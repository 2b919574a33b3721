"""Pages written as web archives and read back."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from pomona.llm import archives

SCHEMA = "page_id long, url string, html string, digest string, part int"


def expected(rows: list[tuple], least: int = 0) -> list[tuple]:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest, payload) per page with an id of its own."""
    holder = {}
    for i, _, html, *_ in rows:
        holder[html or ""] = max(i, holder.get(html or "", i))
    out = []
    for i, _, html, *_ in rows:
        payload = (html or "").encode()
        revisit = len(payload) >= least and holder[html or ""] != i
        out.append((i, "revisit" if revisit else "response", holder[html or ""] if revisit else None, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None if revisit else payload))
    return sorted(out, key=str)


def pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def some_rows() -> list[tuple]:
    rows = [(i * 37 % 1009, f"http://a.example/{i}?q=é x", f"<p>{i % 700}</p>\r\n\r\nWARC/1.1\r\n" * (i % 4), "clash", 1) for i in range(1009)]
    return rows + [(5000, None, None, None, None), (5001, "http://b.example/\r\nWARC-Type: x", "é" * 700_000, "", 0), (-5, "", " ", "", 0)]


@pytest.mark.parametrize("least", [0, 40])
def test_pages_come_back(spark, scratch, monkeypatch, least):
    monkeypatch.setattr(archives, "RANGE_BYTES", 100_000)
    rows = some_rows()
    manifest = archives.write_archives(pages(spark, rows), scratch, file_bytes=3000, least_bytes=least)
    back = archives.read_archives(spark, scratch)
    got = back.select("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload").collect()
    assert sorted((tuple(None if v is None else bytes(v) if isinstance(v, bytearray) else v for v in r) for r in got), key=str) == expected(rows, least)
    urls = {r["page_id"]: r["url"] for r in back.collect()}
    assert urls[37] == "http://a.example/1?q=é x" and urls[5000] == "about:blank" and urls[5001] == rows[-2][1]
    files = {r["file"]: r for r in manifest.collect()}
    assert len(files) > 10 and {f for f in os.listdir(scratch) if not f.startswith("manifest")} == set(files)
    for name, row in files.items():
        content = open(f"{scratch}/{name}", "rb").read()
        assert len(content) == row["bytes"] and hashlib.sha256(content).hexdigest() == row["sha256"]


def test_files_do_not_depend_on_the_order_of_rows_or_on_partitions(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 5_000)
    one = archives.write_archives(pages(spark, some_rows()), f"{scratch}/one").collect()
    two = archives.write_archives(pages(spark, some_rows()[::-1]).repartition(7), f"{scratch}/two").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, two)) and len(one) > 1


def test_repeated_rows_and_null_ids(spark, scratch):
    rows = [(1, "u", "a", "", 0), (1, "u", "a", "", 0), (1, "u", "b", "", 0), (None, "u", "a", "", 0), (None, "v", "c", "", 0), (None, "v", "c", "", 0)]
    archives.write_archives(pages(spark, rows), scratch)
    got = archives.read_archives(spark, scratch, payloads=False).select("page_id", "record_type", "refers_to", "payload").collect()
    want = [(1, "response", None), (1, "revisit", 1), (1, "response", None), (None, "revisit", 1), (None, "response", None), (None, "revisit", None)]
    assert sorted(map(str, map(tuple, got))) == sorted(str((*w, None)) for w in want)


def test_no_pages(spark, scratch):
    assert archives.write_archives(pages(spark, some_rows()).limit(0), scratch).count() == 0
    assert archives.read_archives(spark, scratch).count() == 0


def test_damaged_file_is_an_error(spark, scratch):
    name = archives.write_archives(pages(spark, [(1, "u", "text", "", 0)]), scratch).first()["file"]
    bad = archives.page_record(1, "u", b"text", None, archives.UNKNOWN_DATE).replace(b"\x1f\x8b", b"\x1f\x8c", 1)
    with open(f"{scratch}/{name}", "ab") as f:
        f.write(bad)
    with pytest.raises(Exception, match="BadGzipFile|damaged|Not a gzipped"):
        archives.read_archives(spark, scratch).agg(F.count("page_id")).collect()
