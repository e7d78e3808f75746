"""Archives keep every page, and equal payloads only once."""

import hashlib

from shelfcast.llm import warc
from shelfcast.llm.storage import new_folder

SCHEMA = "page_id long, url string, html string, payload string, digest string"


def _written(spark, rows):
    path = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), path)
    return warc.read_archives(spark, path)


def test_round_trip_with_copies_nulls_and_long_pages(spark):
    long = "é<p>\r\n\r\n" * 200
    texts = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "", 7: "x" * 3_000_000, None: long, 9: long, 10: "y" * 1000, 11: "y" * 1000}
    rows = [(k, f"http://a.example/{k} \n" if k != 4 else None, v, "clash", "clash") for k, v in texts.items()]
    found = {r.page_id: r for r in _written(spark, rows * 1).collect()}
    assert set(found) == set(texts)
    for k, text in texts.items():
        raw, row = (text or "").encode(), found[k]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        same = [j for j, t in texts.items() if t == text and j is not None]
        original = max(same, default=None)
        if len(raw) >= 1000 and k != original:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", original, None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, raw)


def test_many_pages_fill_several_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_ROWS", 9)
    monkeypatch.setattr(warc, "FILE_BYTES", 20_000)
    rows = [(i, "http://a.example/", f"page {i} " * (i % 700), None, None) for i in range(900)]
    assert sorted(r.page_id for r in _written(spark, rows).collect()) == list(range(900))


def test_no_pages(spark):
    assert _written(spark, []).count() == 0
