"""Movies under several ids, on a small made-up catalog."""

from __future__ import annotations

from collections import Counter

from reelstats.plans import unify
from reelstats.sources import tables

CATALOG = [
    (5, "Paper Moons (1995)"),
    (9, " paper  MOONS (1995) "),
    (9, "Moons of Paper (1995)"),
    (12, "Moons of paper (1995)\t"),
    (12, "Moons of paper (1995)\t"),
    (3, "Paper Moons"),
    (4, "paper moons"),
    (7, None),
    (20, "Café (2001)"),
    (21, "CAFÉ (2001)"),
    (30, "Paper Moons (1996)"),
    (31, "Paper Moons (1995) "[::-1]),
]


def test_ids_that_share_a_title(spark, scratch_dir):
    catalog = spark.createDataFrame([(*row, "Drama") for row in CATALOG], tables.SCHEMAS[tables.CATALOG])
    ratings = [(1, 9, 4.0, 7), (1, 9, 4.0, 7), (2, 12, None, 8), (3, None, 1.0, 9), (4, 99, 2.0, None), (5, 3, 3.0, 1)]
    tags = [(1, 21, "fine", 7), (2, None, None, 8)]
    ids = unify.write_unified(
        catalog,
        spark.createDataFrame(ratings, tables.SCHEMAS[tables.RATINGS]),
        spark.createDataFrame(tags, tables.SCHEMAS[tables.TAGS]),
        scratch_dir,
    )
    found = dict(map(tuple, ids.collect()))
    assert ids.count() == len(found)
    assert found == {5: 5, 9: 5, 12: 5, 3: 3, 4: 4, 7: 7, 20: 20, 21: 20, 30: 30, 31: 31}
    moved = [(u, found.get(m, m), *rest) for u, m, *rest in ratings]
    assert Counter(map(tuple, tables.ratings(spark, scratch_dir).collect())) == Counter(moved)
    assert Counter(map(tuple, tables.tags(spark, scratch_dir).collect())) == Counter([(1, 20, "fine", 7), (2, None, None, 8)])


def test_main_ids_are_their_own(spark, odd):
    ids = unify.unify_duplicate_movies(spark, odd)
    found = dict(map(tuple, ids.collect()))
    assert found.keys() == {r.movie_id for r in tables.catalog(spark, odd).collect()}
    assert all(found[main] == main <= movie for movie, main in found.items())
