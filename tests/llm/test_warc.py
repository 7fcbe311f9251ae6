"""WARC archives: round trips, revisits and damaged data (made up here)."""

import gzip
import hashlib
import io
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dimforge.llm.warc import archive_pages, encode_record, mark_revisits, read_archives, read_records, write_archives

SCHEMA = "page_id long, url string, html string"
LONG = "<p>é</p>" * 20
PAGES = [(5, "http://a/\r\nWARC-Type: x", LONG), (3, None, LONG), (9, "http://b/", LONG), (1, "http://c/", "short"),
         (2, "http://d/", "short"), (4, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\n" * 90_000)]


def test_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, SCHEMA).withColumn("payload", F.lit(1)).withColumn("digest", F.lit(2))
    rows = {r["page_id"]: r for r in archive_pages(pages, f"file://{scratch_dir}/w").collect()}
    assert set(rows) == {p[0] for p in PAGES}
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), rows[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r["intact"]
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if page_id in (5, 9) else ("response", None))


def test_archives_roll_over_and_stay_plain_gzip(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, SCHEMA).coalesce(1)
    listed = write_archives(mark_revisits(pages), f"file://{scratch_dir}/w", "2024-01-01T00:00:00Z", archive_bytes=1)
    assert [r["records"] for r in listed.collect()] == [1] * len(PAGES)
    name = listed.first()["archive"]
    assert gzip.decompress(Path(name).read_bytes()).startswith(b"WARC/1.1\r\n")
    assert read_archives(listed, f"file://{scratch_dir}/w").count() == len(PAGES)


def test_damage_is_noticed(spark, scratch_dir):
    record = encode_record(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(record + record[:-20])))
    altered = gzip.compress(gzip.decompress(record).replace(b"\r\n\r\npayload", b"\r\n\r\nPAYLOAD"))
    path = os.path.join(scratch_dir, "x.warc.gz")
    Path(path).write_bytes(record + altered)
    listed = spark.createDataFrame([(path,)], "archive string")
    assert sorted(r["intact"] for r in read_archives(listed, f"file://{scratch_dir}").collect()) == [False, True]


def test_no_pages(spark, scratch_dir):
    assert archive_pages(spark.createDataFrame([], SCHEMA), f"file://{scratch_dir}/w").count() == 0


def test_large_and_missing_ids(spark, scratch_dir):
    """Ids beyond 2**53 keep all digits, with a missing one among them."""
    big = 2 ** 60 + 977
    pages = spark.createDataFrame([(big + 1, "u", LONG), (big, "u", LONG), (None, "u", LONG), (None, "u", None)], SCHEMA)
    rows = archive_pages(pages.coalesce(1), f"file://{scratch_dir}/ids").collect()
    assert sorted([(r["page_id"], r["record_type"], r["refers_to"]) for r in rows], key=str) == sorted([
        (big, "response", None), (big + 1, "revisit", big), (None, "response", None), (None, "response", None)], key=str)
