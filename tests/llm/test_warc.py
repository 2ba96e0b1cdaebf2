"""ARC to WARC and back on made-up archives."""

from __future__ import annotations

import hashlib

import pytest

from gridlens.llm import queries, warc


def _arc(version: int, pages: list[tuple[int, str, bytes]]) -> bytes:
    block = b"%d 0 test\nfields\n" % version
    out = b"filedesc://t.arc 0.0.0.0 20200102030405 text/plain %d\n" % len(block) + block + b"\n"
    more = b"" if version == 1 else b"200 - - 0 t.arc "
    for key, url, payload in pages:
        body = b"HTTP/1.1 200 OK\r\nX-Key: %d\r\n\r\n" % key + payload
        out += url.encode() + b" 192.0.2.1 20200102030405 text/html " + more + b"%d\n" % len(body) + body + b"\n"
    return out


def test_round_trip_keeps_payloads_and_finds_revisits(spark):
    long, odd = b"x" * 100, bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\r\n"
    one = [(7, "http://a/with blank", long), (3, "http://b/", b"short"), (4, "http://c/", odd)]
    two = [(5, "http://d/", long), (6, "http://e/", b"short"), (8, "http://f/", b""), (9, "http://g/", odd)]
    files = [("1.arc", _arc(1, one)), ("2.arc", _arc(2, two)), ("3.arc", b""), ("4.arc", None)]
    rows = queries.convert_archives(spark.createDataFrame(files, "path string, content binary"), "X-Key").collect()
    payloads = {key: payload for key, _, payload in one + two}
    assert {r.page_id for r in rows} == set(payloads) and len(rows) == 7
    for r in rows:
        assert r.payload_digest == hashlib.sha256(payloads[r.page_id]).hexdigest()
        assert r.payload_bytes == len(payloads[r.page_id])
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {7: 5, 9: 4}


def test_stored_payloads_are_exact(spark, scratch):
    odd = bytes(range(256)) * 3
    arcs = spark.createDataFrame([("1.arc", _arc(1, [(1, "http://a/", odd)]))], "path string, content binary")
    from pyspark.sql import functions as F

    warc.write_warc(warc.arc_records(arcs), scratch + "/w", F.lit(1))
    (row,) = warc.read_warc(spark, scratch + "/w").collect()
    assert bytes(row.payload) == odd and row.date == "2020-01-02T03:04:05Z" and row.url == "http://a/"


def test_cut_records_fail():
    with pytest.raises(ValueError):
        list(warc.parse_arc(_arc(1, [(1, "http://a/", b"abc")])[:-3]))
