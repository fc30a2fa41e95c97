"""Jobs without reference SQL, checked on whole tables against plain Python
readings of their rules."""

from __future__ import annotations

import math
import os

import pytest

from reelstats.plans import ingest, steps
from reelstats.sources import tables
from tests import linecheck
from tests.compare import norm

STORES = ["sf0.01", "odd"]


def _lines(spark, store, table):
    return [(r.file, r.line_no, r.value) for r in tables.read_table(spark, store, table).collect()]


@pytest.mark.parametrize("store_name", STORES)
def test_split_csv_fields(spark, data_root, store_name):
    store = os.path.join(data_root, store_name)
    got = {(r.file, r.line_no): list(r.fields) for r in ingest.split_csv_fields(spark, store).collect()}
    want = {}
    for table in (tables.CATALOG_LINES, tables.RATING_LINES, tables.TAG_LINES):
        for f, n, v in _lines(spark, store, table):
            want[(f, n)] = linecheck.fields(v)
    assert got == want
    for (f, n), fields in list(got.items())[:2000]:
        assert ",".join(fields) == ",".join(want[(f, n)])


@pytest.mark.parametrize("store_name", STORES)
def test_late_event_audit(spark, data_root, store_name):
    store = os.path.join(data_root, store_name)
    got = sorted(tuple(r) for r in ingest.late_event_audit(spark, store).collect())
    kept = []
    for f, n, v in _lines(spark, store, tables.RATING_LINES):
        if linecheck.rating(v) is not None:
            kept.append((f, n, linecheck.as_long(linecheck.jtrim(linecheck.fields(v)[3]))))
    want, best = [], {}
    for f, n, ts in sorted(kept):
        if f in best and ts < best[f] - 86400:
            want.append((f, n, ts, best[f] - ts))
        best[f] = ts if f not in best else max(best[f], ts)
    assert got == sorted(want)


@pytest.mark.parametrize("store_name", STORES)
def test_merge_catalog_export(spark, data_root, store_name):
    store = os.path.join(data_root, store_name)
    catalog = [tuple(r) for r in tables.catalog(spark, store).collect()]
    exported = {}
    for f, n, v in _lines(spark, store, tables.CATALOG_LINES):
        parsed = linecheck.movie(v)
        if parsed is not None:
            key = (f, n)
            if parsed[0] not in exported or key > exported[parsed[0]][0]:
                exported[parsed[0]] = (key, parsed)
    want = [row for row in catalog if row[0] not in exported]
    want += [parsed for _, parsed in exported.values()]
    got = [tuple(r) for r in ingest.merge_catalog_export(spark, store).collect()]
    key = lambda row: tuple("" if x is None else str(x) for x in row)
    assert sorted(got, key=key) == sorted(want, key=key)


@pytest.mark.parametrize("store_name", STORES)
def test_merge_rating_export(spark, data_root, store_name):
    store = os.path.join(data_root, store_name)
    best = {}

    def offer(pair, rank):
        if pair not in best or rank > best[pair]:
            best[pair] = rank

    def rating_rank(r):
        return (1, 0.0) if math.isnan(r) else (0, r)

    for r in tables.ratings(spark, store).collect():
        if None in (r.user_id, r.movie_id, r.rating, r.ts) or linecheck.year(r.ts) is None:
            continue
        offer((r.user_id, r.movie_id), (r.ts, 0, "", 0, rating_rank(r.rating), r.rating))
    for f, n, v in _lines(spark, store, tables.RATING_LINES):
        parsed = linecheck.rating(v)
        if parsed is None:
            continue
        fields = linecheck.fields(v)
        user = linecheck.as_long(linecheck.jtrim(fields[0]))
        if user is None:
            continue
        ts = linecheck.as_long(linecheck.jtrim(fields[3]))
        offer((user, parsed[0]), (ts, 1, f, n, (0, 0.0), parsed[2]))
    want = sorted(norm((u, m, rank[5], rank[0])) for (u, m), rank in best.items())
    got = sorted(norm(tuple(r)) for r in ingest.merge_rating_export(spark, store).collect())
    assert got == want


@pytest.mark.parametrize("store_name", STORES)
def test_typed_and_cleaned_fields(spark, data_root, store_name):
    store = os.path.join(data_root, store_name)
    titles = {(r.file, r.line_no): (r.raw_title, r.title) for r in steps.clean_titles(spark, store).collect()}
    for f, n, v in _lines(spark, store, tables.CATALOG_LINES):
        fields = linecheck.fields(v)
        if len(fields) >= 2:
            assert titles.pop((f, n)) == (fields[1], linecheck.unquote(linecheck.jtrim(fields[1])))
    assert not titles
    typed = {(r.file, r.line_no): r for r in steps.cast_numeric_fields(spark, store).collect()}
    for f, n, v in _lines(spark, store, tables.RATING_LINES):
        fields = linecheck.fields(v) + [None] * 4
        row = typed[(f, n)]
        want_user = None if fields[0] is None else linecheck.as_long(linecheck.jtrim(fields[0]))
        want_ts = None if fields[3] is None else linecheck.as_long(linecheck.jtrim(fields[3]))
        assert (row.user_id, row.ts) == (want_user, want_ts)
        assert row.year == linecheck.year(want_ts)
