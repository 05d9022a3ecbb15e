"""Archives written and read back, and archives of other tools."""

from __future__ import annotations

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from parcelworks.llm.common import shared_path
from parcelworks.llm.record_files import open_folder
from parcelworks.llm.warc import read_warc, write_warc

BIG, OTHER = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60, "x" * 1000
PAGES = [(1, "http://a/1", BIG), (2, "http://a/2", BIG), (9, None, BIG), (3, "http://a/ü b", OTHER), (4, "http://b/\nx", None),
         (5, "http://b/5", ""), (6, "http://b/6", "small"), (7, "http://b/7", "small"), (None, "http://b/8", "no key")]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    for compress in (False, True):
        path = shared_path(spark, "archives")
        write_warc(pages, path, "2025-01-01T00:00:00Z", compress=compress)
        rows = {r["record_id"]: r for r in read_warc(spark, path).collect()}
        assert len(rows) == len(PAGES)
        for key, _, html in PAGES:
            row, payload = rows[f"urn:page:{'' if key is None else key}"], (html or "").encode()
            assert row["payload_length"] == len(payload) and row["payload_digest"] == hashlib.sha1(payload).hexdigest()
            if key in (1, 2):
                assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", "urn:page:9", None)
            else:
                assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)
        revisits = read_warc(spark, path).where("record_type = 'revisit' AND target_uri LIKE 'http://a/%' AND payload_length > 5")
        assert revisits.count() == 2
        assert "record_type" not in revisits._jdf.queryExecution().executedPlan().toString().split("Filter", 1)[-1].split("\n")[0]
        assert read_warc(spark, path, payloads=False).where(F.col("payload").isNotNull()).count() == 0
    empty = shared_path(spark, "archives")
    write_warc(pages.where("false"), empty, "2025-01-01T00:00:00Z")
    assert read_warc(spark, empty).count() == 0


def test_archives_of_other_tools(spark):
    path = shared_path(spark, "archives")
    _, folder = open_folder(path)
    os.makedirs(f"{folder}/deep")
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    body = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\nhello"
    page = (b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Target-URI: http://a/\r\n long\r\n"
            b"Content-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n" % len(body)) + body + b"\r\n\r\n"
    with open(f"{folder}/deep/one.warc.gz", "wb") as f:
        f.write(gzip.compress(info) + gzip.compress(page))
    rows = {r["record_id"]: r for r in read_warc(spark, path).collect()}
    assert bytes(rows["urn:uuid:1"]["payload"]) == b"abcde"
    assert bytes(rows["urn:uuid:2"]["payload"]) == b"hello" and rows["urn:uuid:2"]["target_uri"] == "http://a/ long"
