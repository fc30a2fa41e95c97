"""Ingest of CSV export lines: the documented edge cases and a brute-force
comparison on whole export tables."""

from __future__ import annotations

import math
import os

import pytest

from reelstats.sources import exports, tables
from tests import linecheck


def lines_df(spark, values, file="f.csv"):
    rows = [(file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING")


# Made-up export lines for the test, many deliberately malformed.
MOVIE_CASES = [
    ("movieId,title,genres", None),
    ("7,Short", None),
    ("8,Empty,", None),
    ("9,Extra,Drama,x", (9, "Extra", "Drama")),
    ('10, "Pad, X" ,Drama', (10, "Pad, X", "Drama")),
    ("11,,Drama", (11, "", "Drama")),
    ('12,Bad "q,Drama', None),
    ('13,Quoted, "Drama" ', (13, "Quoted", '"Drama"')),
    ("14,Slash,Sci/Fi", (14, "Slash", "Sci/Fi")),
    ('5,"Say ""When"" (1999)",Comedy|Drama', (5, 'Say ""When"" (1999)', "Comedy|Drama")),
    ("\ufeffmovieId,title,genres", None),  # a header behind a byte-order mark
    ("", None),
    ("15,Tail (2001),Drama\r", (15, "Tail (2001)", "Drama")),
    ("+16,Signed,Drama", (16, "Signed", "Drama")),
    ("9223372036854775808,Too big,Drama", None),
]

RATING_CASES = [
    ("abc,1,4.0,959817600", (1, 2000, 4.0)),
    ("1, 1 , 9.5 ,959817600", (1, 2000, 9.5)),
    ("1,1.0,4.0,959817600", None),
    ("1,1,,959817600", None),
    ("1,1,4.0,2000-06-01", None),
    ("1,1,4.0,-1", (1, 1969, 4.0)),
    ("1,1,4.0,9000000000000000000", None),
    ("1,1,4,959817600", (1, 2000, 4.0)),
    ("1,1,NaN,959817600", (1, 2000, math.nan)),
    ("1,1,4.0", None),
    ("1,1,4.0,959817600,extra", (1, 2000, 4.0)),
    ("1,1,4.0,-62135596800", (1, 1, 4.0)),
    ("1,1,4.0,-62135596801", None),
    ("1,1,4.0,253402300799", (1, 9999, 4.0)),
    ("1,1,4.0,253402300800", None),
    ("userId,movieId,rating,timestamp", None),
]

TAG_CASES = [
    ("1,1,,959817600", (1, 2000)),
    ("1,1,a,b,959817600", None),
    ('1,1,"a,b",959817600', (1, 2000)),
    ("1,1,fun,959817600,", (1, 2000)),
    ("1,m12,fun,959817600", None),
]


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("job,cases,cols", [
    (exports.ingest_movies, MOVIE_CASES, ["movie_id", "title", "genres"]),
    (exports.ingest_ratings, RATING_CASES, ["movie_id", "year", "rating"]),
    (exports.ingest_tags, TAG_CASES, ["movie_id", "year"]),
])
def test_documented_lines(spark, job, cases, cols):
    df = job(lines_df(spark, [c[0] for c in cases]))
    got = {r.line_no: _key(tuple(r[c] for c in cols)) for r in df.collect()}
    want = {i + 1: _key(c[1]) for i, c in enumerate(cases) if c[1] is not None}
    assert got == want


def test_extreme_epoch_does_not_fail(spark):
    df = exports.ingest_ratings(lines_df(spark, ["1,1,4.0,9223372036854775807", "1,1,4.0,0"]))
    assert [r.year for r in df.collect()] == [1970]


def test_split_fields(spark):
    values = ["", ",,,", 'a,"b,c",d', ',lead,,inner,', 'x,"odd,y,z', 'p,q"r,s']
    got = {r.line_no: r.fields for r in exports.split_fields(lines_df(spark, values)).collect()}
    assert got == {i + 1: linecheck.fields(v) for i, v in enumerate(values)}
    assert got[1] == [""] and got[2] == [""]
    assert got[3] == ["a", '"b,c"', "d"]
    assert got[4] == ["", "lead", "", "inner"]


def test_many_quotes_do_not_overflow(spark):
    line = "1," + '""' * 20000 + ",Drama"
    rows = exports.ingest_movies(lines_df(spark, [line])).collect()
    assert len(rows) == 1 and rows[0].genres == "Drama"


def test_year_in_other_zone(spark):
    df = exports.ingest_ratings(lines_df(spark, ["1,1,4.0,978305400"]), tz="Europe/Rome")
    assert df.first().year == 2001
    assert exports.ingest_ratings(lines_df(spark, ["1,1,4.0,978305400"])).first().year == 2000


@pytest.mark.parametrize("store_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,job,check", [
    (tables.CATALOG_LINES, exports.ingest_movies, linecheck.movie),
    (tables.RATING_LINES, exports.ingest_ratings, linecheck.rating),
    (tables.TAG_LINES, exports.ingest_tags, linecheck.tag),
])
def test_ingest_matches_brute_force(spark, data_root, store_name, table, job, check):
    store = os.path.join(data_root, store_name)
    lines = tables.read_table(spark, store, table)
    cols = {
        linecheck.movie: ["movie_id", "title", "genres"],
        linecheck.rating: ["movie_id", "year", "rating"],
        linecheck.tag: ["movie_id", "year"],
    }[check]
    got = {(r.file, r.line_no): _key(tuple(r[c] for c in cols)) for r in job(lines).collect()}
    want = {}
    for r in lines.collect():
        parsed = check(r.value)
        if parsed is not None:
            want[(r.file, r.line_no)] = _key(parsed)
    assert got == want


@pytest.mark.parametrize("store_name", ["sf0.01", "odd"])
def test_quarantine_and_summary_laws(spark, data_root, store_name):
    store = os.path.join(data_root, store_name)
    movies, ratings, tags_ = (
        tables.catalog_lines(spark, store),
        tables.rating_lines(spark, store),
        tables.tag_lines(spark, store),
    )
    bad = exports.quarantine_lines(movies, ratings, tags_)
    summary = {(r.source, r.file): r for r in exports.ingest_file_summary(movies, ratings, tags_).collect()}
    for source, lines, job in [
        ("movies", movies, exports.ingest_movies),
        ("ratings", ratings, exports.ingest_ratings),
        ("tags", tags_, exports.ingest_tags),
    ]:
        kept = {(r.file, r.line_no) for r in job(lines).collect()}
        dropped = {(r.file, r.line_no) for r in bad.where(f"source = '{source}'").collect()}
        every = {(r.file, r.line_no) for r in lines.collect()}
        assert kept.isdisjoint(dropped) and kept | dropped == every
        for (src, file), row in summary.items():
            if src == source:
                assert row.kept == sum(1 for k in kept if k[0] == file)
                assert row.kept + row.dropped == row.lines


def test_text_lines_numbers_each_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "export")
    os.makedirs(folder)
    for name, count in [("a.csv", 5000), ("b.csv", 3)]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("".join(f"{name}-{i}\n" for i in range(1, count + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = tables.text_lines(spark, folder)
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5003
    for r in rows:
        assert r.value == f"{os.path.basename(r.file)}-{r.line_no}"
