"""What exports change, on small made-up tables and by what must add up."""

from __future__ import annotations

from collections import Counter

from reelstats.operators.aggregates import rating_stats
from reelstats.operators.events import counted_ratings
from reelstats.plans import changes, core, ingest, reports
from reelstats.sources import exports, tables

CATALOG = [
    (1, "Paper Moons (1995)", "Drama"),
    (2, "Tin Sea (1996)", "Drama|Comedy"),
    (2, "Tin Sea (1996)", "Drama"),
    (3, None, "Drama"),
    (4, "Old Road (1990)", "War|War"),
]
EXPORT = [
    "movieId,title,genres",
    "1,Paper Moons (1995),Drama",
    "2,Tin Sea (1996),Drama",
    "3,Night Bus (2001),Drama",
    "5,First Name (2002),War",
    "5,New Film (2002),Comedy",
    "x,Broken,Drama",
]


def _tables(spark):
    lines = [("movies.csv", n, line) for n, line in enumerate(EXPORT, 1)]
    return (
        spark.createDataFrame(CATALOG, tables.SCHEMAS[tables.CATALOG]),
        spark.createDataFrame(lines, tables.SCHEMAS[tables.CATALOG_LINES]),
    )


def test_catalog_changes(spark):
    catalog, lines = _tables(spark)
    found = {r.movie_id: tuple(r)[1:] for r in changes.catalog_changes(catalog, lines).collect()}
    assert found == {
        1: ("unchanged", "Paper Moons (1995)", "Drama", False, False),
        2: ("changed", "Tin Sea (1996)", "Drama", False, True),
        3: ("changed", "Night Bus (2001)", "Drama", True, False),
        5: ("added", "New Film (2002)", "Comedy", False, False),
    }
    merged = changes.catalog_changes(ingest.merge_catalog(catalog, lines), lines)
    assert {r.change for r in merged.collect()} == {"unchanged"}


def test_ranking_changes(spark):
    catalog, lines = _tables(spark)
    ratings = [(1, 1, 4.0, 7), (1, 2, 4.0, 7), (1, 4, 5.0, 7), (2, 4, None, 7), (2, 3, 5.0, None)]
    new = spark.createDataFrame([(1, 2.0), (3, 4.0), (5, 3.5), (4, float("nan"))], "movie_id bigint, rating double")
    totals = changes.rating_totals(spark.createDataFrame(ratings, tables.SCHEMAS[tables.RATINGS]), new)
    found = changes.ranking_changes(catalog, ingest.merge_catalog(catalog, lines), totals).collect()
    assert sorted(tuple(map(str, row)) for row in found) == [
        ("Comedy", "2", "1", "0", "4.0", "4.0"),
        ("Comedy", "5", "0", "1", "None", "3.5"),
        ("Drama", "1", "1", "0", "4.0", "3.0"),
        ("Drama", "2", "2", "1", "4.0", "4.0"),
        ("Drama", "3", "0", "1", "None", "4.0"),
        ("War", "4", "2", "0", "5.0", "nan"),
    ]
    assert changes.ranking_changes(catalog, catalog, changes.rating_totals(
        spark.createDataFrame(ratings, tables.SCHEMAS[tables.RATINGS]), new.limit(0)
    )).isEmpty()


def test_ranking_changes_add_up(spark, odd):
    catalog = ingest.merge_catalog(tables.catalog(spark, odd), tables.catalog_lines(spark, odd))
    old = counted_ratings(tables.ratings(spark, odd)).select("movie_id", "year", "rating")
    new = exports.ingest_ratings(tables.rating_lines(spark, odd)).select("movie_id", "year", "rating")
    difference = Counter({r.genre: r.num for r in reports.genre_ranking(catalog, rating_stats(old.union(new))).collect()})
    difference.subtract({r.genre: r.num for r in core.genre_ranking(spark, odd).collect()})
    found = Counter()
    for row in changes.genre_ranking_changes(spark, odd).collect():
        found[row.genre] += row.num_after - row.num_before
    assert {g: n for g, n in found.items() if n} == {g: n for g, n in difference.items() if n}
