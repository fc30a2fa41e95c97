"""Archives: what is written is read back, in one global order."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

from reelstats.llm import warc


def test_merge_runs_sorts():
    draw = random.Random(5)
    for width in range(0, 9):
        runs = [sorted((draw.randrange(20), k) for k in range(draw.randrange(30))) for _ in range(width)]
        assert list(warc.merge_runs([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_archives_round_trip(spark):
    pages = {
        1: ("http://b.example/x", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), 2: ("http://a.example/", None), 3: (None, ""),
        4: ("https://www.b.example/x", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), 5: ("bad\r\nurl: [", "z" * 100_000),
    }
    table = spark.createDataFrame([(i, u, h) for i, (u, h) in pages.items()], "page_id bigint, url string, html string")
    rows = warc.archive_pages(table).collect()
    first = {}
    for page_id, (_, html) in pages.items():
        payload = (html or "").encode()
        row = next(r for r in rows if r.page_id == page_id)
        original = first.setdefault(payload, page_id)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.refers_to == (None if original == page_id else original)
        assert row.record_type == ("response" if original == page_id else "revisit")
    order = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert order == sorted(order)


def test_ids_and_times_come_back_unchanged(spark):
    large = 2**60 + 1
    rows = [
        (large, "http://a.example/1", "<p>same</p>"), (large + 2, "http://a.example/2", "<p>same</p>"),
        (7, "http://a.example/3", "one"), (7, "http://a.example/3", "two"), (3, "http://a.example/4", "two"),
        (None, "http://a.example/5", "two"), (None, "http://a.example/5", "three"),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr(
        "*", "timestamp_seconds(1706781600) AS captured_at", "'x' AS run"
    )
    found = warc.archive_pages(pages).collect()
    assert {r.captured_at for r in found} == {"2024-02-01T10:00:00Z"}
    digest = {html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode() for _, _, html in rows}
    assert Counter((r.page_id, r.payload_digest, r.refers_to) for r in found) == Counter([
        (large, digest["<p>same</p>"], None), (large + 2, digest["<p>same</p>"], large),
        (7, digest["one"], None), (7, digest["two"], 3), (3, digest["two"], None),
        (None, digest["two"], None), (None, digest["three"], None),
    ])


def test_empty_table(spark):
    assert warc.archive_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
