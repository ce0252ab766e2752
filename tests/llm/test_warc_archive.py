"""Round trips through the archive, on pages made up for the tests."""

import gzip

import pytest

from strata.llm import warc_archive

LONG = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20
ROWS = [
    (1, "http://a/", "short"),
    (2, None, "short"),
    (3, "http://a/\r\nX: y", LONG),
    (4, "http://b/", LONG),
    (5, "http://c/", None),
    (None, "http://d/", LONG),
    (6, "http://e/", "z" * 200_000),
    (3, "http://a/\r\nX: y", LONG),
]
SCHEMA = "page_id long, url string, html string, payload string"


def archive(spark, rows, folder):
    pages = spark.createDataFrame([(*r, "clashing name") for r in rows], SCHEMA)
    warc_archive.write_archive(pages, folder)


def test_every_page_gets_its_exact_payload_back(spark, scratch_dir):
    archive(spark, ROWS, f"{scratch_dir}/a")
    got = warc_archive.restore_records(spark, f"{scratch_dir}/a").collect()
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(((r["page_id"], bytes(r["payload"]).decode()) for r in got), key=key) == sorted(
        ((i, html or "") for i, _, html in ROWS), key=key
    )
    kinds = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in got}
    assert kinds[4] == kinds[None] == ("revisit", 3)
    assert kinds[1] == kinds[2] == kinds[3] == ("response", None)


def test_files_hold_one_record_per_page_and_each_long_payload_once(spark, scratch_dir):
    archive(spark, ROWS[:4], f"{scratch_dir}/a")
    files = spark.read.format("binaryFile").load(f"{scratch_dir}/a/records").collect()
    records = [r for f in files for r in warc_archive.parse_records(bytes(f["content"]))]
    assert len(records) == 4
    assert sum(payload == LONG.encode() for _, payload in records) == 1


def test_no_pages(spark, scratch_dir):
    archive(spark, [], f"{scratch_dir}/a")
    assert warc_archive.restore_records(spark, f"{scratch_dir}/a").count() == 0


def test_a_cut_record_is_refused():
    with pytest.raises(ValueError):
        list(warc_archive.parse_records(gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")))
