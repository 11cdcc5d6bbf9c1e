"""Archives written and read back, on small rows and odd ones. All pages here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwright.llm import warc

LONG = "<p>É\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>" * 4
PAGES = [
    (7, "http://a.test/7", LONG),
    (3, "http://a.test/3?q=a b\r\nPage-ID: 9", LONG),
    (5, None, LONG),
    (3, "http://a.test/3?q=a b\r\nPage-ID: 9", LONG),
    (None, "http://a.test/none", LONG),
    (8, "http://a.test/8", "short"),
    (9, "http://a.test/9", "short"),
    (10, "http://a.test/10", None),
    (11, "", ""),
    (12, "http://a.test/12", "x" * 99),
    (13, "http://a.test/13", "x" * 99),
    (14, "http://a.test/14", "é" * 50),
    (15, "http://a.test/15", "é" * 50),
    (16, "http://a.test/16", "\r\n\r\n" * 30_000),
]


@pytest.mark.parametrize("parts", [1, 3, 20])
def test_pages_come_back_and_payloads_are_held_once(spark, tmp_path, parts):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("another column"))
    warc.write_archives(pages.repartition(parts), str(tmp_path / "new"), spark)
    records = warc.read_archives(spark, str(tmp_path / "new"))
    kinds = Counter()
    for r in records.collect():
        html = next((h or "").encode() for i, _, h in PAGES if i == r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha256(html).hexdigest())
        assert r.payload == (html if r.record_type == "response" else None)
        kinds[r.page_id, r.record_type, r.refers_to] += 1
    revisits = {(7, 3): 1, (3, 3): 1, (5, 3): 1, (None, 3): 1, (15, 14): 1}
    assert kinds == {(i, "revisit", o): n for (i, o), n in revisits.items()} | {(i, "response", None): 1 for i in (3, 8, 9, 10, 11, 12, 13, 14, 16)}
    back = Counter(tuple(r) for r in warc.whole_pages(records).collect())
    escaped = {PAGES[1][1]: "http://a.test/3?q=a%20b%0D%0APage-ID:%209"}
    assert back == Counter((i, escaped.get(u, u), h or "") for i, u, h in PAGES)


def test_no_pages_give_no_records(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(none, str(tmp_path / "new"), spark)
    assert warc.read_archives(spark, str(tmp_path / "new")).count() == 0


def test_records_are_framed_by_their_lengths(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "new"), spark)
    types = Counter()
    for file in (tmp_path / "new").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
            types[fields["WARC-Type"]] += 1
            data = rest[size + 4 :]
    assert types == {"response": 9, "revisit": 5}
