"""Ratings before each rating, for keys that are summed at once and day by day."""

from __future__ import annotations

import random

from reelstats.plans import rating_history


def test_large_and_small_keys_count_earlier_ratings_alike(spark, monkeypatch):
    monkeypatch.setattr(rating_history, "LARGE_KEY", 20)
    draw = random.Random(3)
    # Movie 0 is large. Times repeat, and the days before 1970 are negative.
    rows = [(u, 0 if u % 2 else u % 9, draw.randrange(1, 11) / 2, draw.randrange(-3, 4) * 43_200) for u in range(90)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    found = rating_history.with_earlier_ratings(ratings, "movie_id", "movie", ratings)
    expected = []
    for user, movie, rating, ts in rows:
        before = [r for _, m, r, t in rows if m == movie and t < ts]
        expected.append((user, movie, rating, ts, len(before), sum(before) / len(before) if before else None))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
