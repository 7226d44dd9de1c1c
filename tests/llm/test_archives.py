"""Web archives: an exact round trip through segments, chunks and revisits."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs
from ledgerloom.llm.archives import base32_sha1, decode_chunked, read_archives, write_archives
from ledgerloom.sources.sinks import new_job_folder

# Made up: the fifth page holds what looks like the end of one record and the beginning of another.
PAGES = [(1, "http://a", "é" * 5000), (2, None, None), (3, "http://b\r\nX: y", "é" * 5000), (None, "http://c", "abc"),
         (4, "http://d", "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"), (5, "", ""), (6, "http://e", "q" * 3000)]


def test_round_trip(spark):
    folder = new_job_folder(spark, "test-archives")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archives(pages, folder, segment_bytes=777, chunk_bytes=501)
    rows = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, page in PAGES:
        payload, row = (page or "").encode(), rows[page_id]
        assert row.payload_length == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id in (3, 5):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", page_id - 2 if page_id == 3 else 2, None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)


def test_pages_of_usual_length_are_segmented(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_job_folder", lambda *_: f"{tmp_path}/archives")
    pages = [(i, "http://a", f"{i}" * 3000) for i in range(1, 5)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r.page_id: r for r in jobs.archive_pages(spark, str(tmp_path)).collect()}
    written = spark.read.text(f"{tmp_path}/archives")
    assert written.filter(F.col("value").startswith("WARC-Type: continuation")).count() >= len(pages)
    for page_id, _, page in pages:
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (3000, digest)


def test_small_payloads_may_stay_responses(spark):
    folder = new_job_folder(spark, "test-archives")
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                  "page_id long, url string, html string")
    write_archives(pages, folder, revisit_from=3)
    assert [r.page_id for r in read_archives(spark, folder).filter("record_type = 'revisit'").collect()] == [4]


def test_empty_table_and_digest(spark):
    folder = new_job_folder(spark, "test-archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0
    row = spark.range(1).select(base32_sha1(F.lit("abc").cast("binary"))).first()
    assert row[0] == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()


def test_a_short_chunk_is_an_error():
    assert decode_chunked(b"3\r\nabc\r\n0\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        decode_chunked(b"9\r\nabc")
