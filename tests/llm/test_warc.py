"""Archives of made-up pages: exact round trips, revisits, and archives written by hand."""

import gzip
import hashlib

import pytest

from creditlens.llm import warc

LONG = "é<p>" * 20_000
MARKED = "a page that quotes an archive:\r\n\r\nWARC/1.0\r\nContent-Length: 5\r\n\r\nabcde" + "\r\n\r\nWARC/1.1\r\n" * 100
PAGES = [
    (1, "http://a.example/", "short"), (2, "http://b.example/", "short"), (3, None, None), (4, "http://c.example/\r\nX: 1", ""),
    (5, "http://d.example/", LONG), (9, "http://e.example/", LONG), (7, "http://f.example/", LONG), (8, "http://g.example/", MARKED),
    (None, "http://h.example/", "x" * 2000), (11, "http://i.example/", "x" * 2000), (12, "http://j.example/", "y" * 999), (13, "http://k.example/", "y" * 999),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*page, "extra") for page in PAGES], "page_id bigint, url string, html string, digest string").repartition(2)


def test_pages_come_back_from_archives(pages):
    found = {row["page_id"]: row for row in warc.archive_report(pages).collect()}
    assert len(found) == len(PAGES)
    revisits = {5: 9, 7: 9, None: 11}
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", revisits[page_id]) if page_id in revisits else ("response", None))
        assert row["intact"]


def test_payloads_are_exact(spark, pages, tmp_path):
    warc.write_archives(pages, str(tmp_path / "archives"))
    found = {row["page_id"]: row for row in warc.read_pages(spark, str(tmp_path / "archives")).collect()}
    for page_id, url, html in PAGES:
        if found[page_id]["record_type"] == "response":
            assert bytes(found[page_id]["payload"]) == (html or "").encode()
        assert found[page_id]["url"] == (url and url.replace("\r", "%0D").replace("\n", "%0A"))


def test_no_pages(pages):
    assert warc.archive_report(pages.where("false")).count() == 0


def record(fields, block, length=None):
    lines = [f"{name}: {value}" for name, value in fields.items()] + [f"Content-Length: {len(block) if length is None else length}"]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    """Segments in other files and out of order, chunk extensions, a missing segment, a short record, plain bodies."""
    http = b"HTTP/1.1 200 OK\r\nTRANSFER-encoding: Chunked\r\n\r\n5;x=1\r\nhello\r\n6\r\n world\r\n0\r\n\r\n"
    first = {"WARC-Type": "response", "WARC-Record-ID": "<a>", "WARC-Segment-Number": 1, "Page-ID": 1}
    rest = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": "<a>"}
    last = rest | {"WARC-Record-ID": "<c>", "WARC-Segment-Number": 3, "WARC-Segment-Total-Length": len(http)}
    lone = {"WARC-Type": "response", "WARC-Record-ID": "<d>", "WARC-Segment-Number": 1, "Page-ID": 2}
    plain = {"warc-type": "response", "WARC-Record-ID": "<e>", "Page-ID": 3}
    files = [
        [record({"WARC-Type": "warcinfo"}, b"software: hand"), record(last, http[60:]), record(first, http[:40])],
        [record(lone, http[:40]), record(rest | {"WARC-Record-ID": "<b>", "WARC-Segment-Number": 2}, http[40:60])],
        [record(plain, b"HTTP/1.0 200 OK\r\n\r\nplain\r\n\r\nbody"), record(plain | {"Page-ID": 4}, b"HTTP/1.0 200 OK\r\n\r\ncut", 500)],
    ]
    for n, records in enumerate(files):
        # Public archives compress each record by itself.
        (tmp_path / f"{n}.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = {row["page_id"]: (bytes(row["payload"]), row["intact"]) for row in warc.read_pages(spark, str(tmp_path)).collect()}
    assert found[1] == (b"hello world", True)
    assert not found[2][1]
    assert found[3] == (b"plain\r\n\r\nbody", True)
    assert found[4][0].startswith(b"cut") and not found[4][1]
