"""Web archives: an exact round trip, members that stand alone, and streams of any cut."""

from __future__ import annotations

import gzip
import hashlib
import json

import pytest

from caseledger.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, digest string, id string"


def test_round_trip(spark):
    texts = ["", None, "é" * 600, "x" * 999, "x" * 1000, "a\r\n\r\nWARC/1.1\r\n\r\n" * 90, "漢\x00\n", "big " * 900_000]
    data = [(i, f"http://h/{i} é\n", texts[i % len(texts)], "a", "b", "c") for i in range(40)]
    data += [data[39], (None, None, "y" * 2000, None, None, None)]
    archives = warc.archive_pages(spark.createDataFrame(data, SCHEMA)).collect()
    found = warc.read_archives(spark, [a.archive for a in archives]).collect()
    assert sum(a.n_records for a in archives) == len(found) == len(data)
    by_id = {r.record_id: r for r in found}
    for page_id, _, html, *_ in data:
        payload = (html or "").encode()
        record = by_id[f"<urn:page:{'none' if page_id is None else page_id}>"]
        largest = max((d[0] for d in data if d[2] == html and d[0] is not None), default=None)
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if len(payload) >= 1000 and largest != page_id:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("revisit", f"<urn:page:{largest}>", b"")
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, payload)
    local = archives[0].archive.removeprefix("file://")
    content = open(local, "rb").read()
    entries = [json.loads(line) for line in open(f"{local}.idx")]
    assert sum(e["length"] for e in entries) == len(content)
    for e in entries:
        [(fields, _)] = warc.records(content[e["offset"]:e["offset"] + e["length"]])
        assert fields["warc-record-id"] == e["record_id"]


def test_streams_of_one_or_many_members():
    record = b"WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    for content in (gzip.compress(record * 3), gzip.compress(record) * 3, gzip.compress(record * 3)[:0]):
        assert [block for _, block in warc.records(content)] == ([b"hello"] * 3 if content else [])
    with pytest.raises(ValueError):
        list(warc.records(gzip.compress(record[:-8])))


def test_no_pages(spark):
    archives = warc.archive_pages(spark.createDataFrame([], SCHEMA)).collect()
    assert warc.read_archives(spark, [a.archive for a in archives]).collect() == []
