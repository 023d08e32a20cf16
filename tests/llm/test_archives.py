from __future__ import annotations

import base64
import gzip
import hashlib
import os

from screenwise.llm import archives, queries


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected(rows):
    holder = {}
    for i, payload in rows:
        holder[payload] = max(i, holder.get(payload, i))
    return {(i, len(p), digest(p), "response" if holder[p] == i else "revisit",
             None if holder[p] == i else holder[p], True) for i, p in rows}


def test_all_pages(spark, folder):
    rows = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    got = queries.archived_pages(spark, folder).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected(rows)


ODD = [(1, None, b""), (2, "http://a/b c\r\nX: y", b"\r\n\r\nWARC/1.1\r\n\r\n"), (3, "u", None), (4, "u", b"\xff\x00\xfe" * 9),
       (5, "u", bytes(range(256)) * 3000), (6, "u", bytes(range(256)) * 3000), (7, "u", b"0\r\n\r\n")]


def test_payloads_come_back(spark):
    """Also binary ones, ones that look like framing, and ones longer than a segment."""
    pages = spark.createDataFrame(ODD, "page_id long, url string, payload binary")
    rows = archives.read_archive(spark, archives.write_archive(pages, least_bytes=1)).collect()
    assert all(r.complete for r in rows)
    got = {r.record_id: (r.record_type, r.payload and bytes(r.payload)) for r in rows}
    want = {f"<urn:page:{i}>": ("response", p or b"") for i, _, p in ODD} | {"<urn:page:5>": ("revisit", None)}
    assert {k: (t, p or b"") for k, (t, p) in got.items()} == {k: (t, p or b"") for k, (t, p) in want.items()}


def test_equal_long_pages_are_two_whole_records(spark):
    page = (1, "u", bytes(range(256)) * 3000)
    pages = spark.createDataFrame([page, page], "page_id long, url string, payload binary")
    rows = archives.read_archive(spark, archives.write_archive(pages)).collect()
    assert [(r.complete, bytes(r.payload)) for r in rows] == [(True, page[2])] * 2


def test_missing_segment_is_reported(spark, tmp_path):
    """An archive made up for the test, with a continuation record left out."""
    payload = os.urandom(3 * archives.SEGMENT_BYTES)
    kept = [r for k, r in enumerate(archives.records(1, "u", payload, None)) if k != 1]
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"".join(r + archives.END for r in kept)))
    assert [(r.record_id, r.complete) for r in archives.read_archive(spark, str(tmp_path)).collect()] == [
        ("<urn:page:1>", False)]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    assert archives.read_archive(spark, archives.write_archive(pages)).count() == 0
