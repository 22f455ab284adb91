"""WARC archives: round trips of pages, revisits, and reading selected records by ranges."""

from __future__ import annotations

import gzip
import hashlib

import pandas as pd
import pytest

from editscope.llm import warc

PAGES = "page_id bigint, url string, html string, archive string"


@pytest.fixture
def odd_pages(spark):
    """Copies of long and short payloads, nulls, odd addresses, a very long page and a clashing column."""
    long, huge = "ä<p>text</p>\r\n\r\n" * 100, "x<b>ø</b>" * 400_000
    rows = [
        (1, "http://a/1", long), (2, "http://a/2", long), (9, "http://a/9", long), (3, "http://a/3", "short"), (4, None, "short"),
        (5, "http://a/5\r\nWARC-Type: x %0A%", None), (6, "http://a/6", ""), (7, "http://a/7", huge), (None, "http://a/n", long),
        (2, "http://a/2", long), (9, "http://a/9", long), (9, "http://a/9b", long + "!"),
    ]
    return spark.createDataFrame([(*r, "own column") for r in rows], PAGES).repartition(3)


def test_pages_round_trip(spark, odd_pages, tmp_path):
    index = warc.write_archives(spark, odd_pages, str(tmp_path / "w"))
    got = warc.read_records(index, str(tmp_path / "w")).collect()
    rows = odd_pages.collect()
    assert len(got) == len(rows)
    by_digest = {r.payload_digest: bytes(r.payload) for r in got if r.record_type == "response"}
    want = sorted((str(r.page_id), str(r.url), (r.html or "").encode()) for r in rows)
    assert sorted((str(r.page_id), str(r.url), by_digest[r.payload_digest]) for r in got) == want
    for r in got:
        assert r.payload_bytes == len(by_digest[r.payload_digest])
        copied = r.page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 9) if copied else ("response", None))


def test_archives_are_plain_gzip_of_whole_records(spark, odd_pages, tmp_path):
    index = warc.write_archives(spark, odd_pages, f"file://{tmp_path}/w")
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "w" / "archives").iterdir())
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == index.count() == 12


def test_selected_records_are_read_by_the_index(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"page {i} " * 300, "") for i in range(500)], PAGES).coalesce(1)
    index = warc.write_archives(spark, pages, str(tmp_path / "w")).where("page_id % 100 = 7")
    got = {r.page_id: bytes(r.payload) for r in warc.read_records(index, str(tmp_path / "w")).collect()}
    assert got == {i: (f"page {i} " * 300).encode() for i in range(7, 500, 100)}


def test_near_records_share_one_read():
    rows = pd.DataFrame({
        "archive": ["a", "a", "a", "b", "b"], "offset": [0, 10, 200_000, 0, warc.RANGE_BYTES], "length": [10, 20, 5, warc.RANGE_BYTES, 9],
    })
    assert [len(r) for r in warc.ranges(rows)] == [2, 1, 1, 1]


def test_a_damaged_payload_is_an_error():
    member, digest = warc.record(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert digest == hashlib.sha1(b"payload").hexdigest() and warc.parse_record(member)["payload"] == b"payload"
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(gzip.compress(gzip.decompress(member).replace(b"payload\r\n\r\n", b"paylord\r\n\r\n")))


def test_an_empty_table_gives_an_empty_index(spark, tmp_path):
    index = warc.write_archives(spark, spark.createDataFrame([], PAGES), str(tmp_path / "w"))
    assert index.count() == 0 and warc.read_records(index, str(tmp_path / "w")).count() == 0
