"""Pairs, similarity, components, PageRank and sketches against brute force
on small rows built here."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelstats.plans import approx
from reelstats.operators.events import counted_ratings, counted_tags
from reelstats.sources import tables


def _groups(seed=11, users=40, movies=30):
    rng = random.Random(seed)
    rows = []
    for u in range(users):
        # User 0 rates nearly everything, like a bulk rater.
        k = movies - 2 if u == 0 else rng.randrange(1, 8)
        for m in rng.sample(range(movies), k):
            rows.append((u, m, float(rng.randrange(1, 11)) / 2))
    return rows


@pytest.mark.parametrize("store_name", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, data_root, store_name):
    store = os.path.join(data_root, store_name)
    ratings = tables.ratings(spark, store)
    exact = {
        r.movie_id: r.n
        for r in ratings.where("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    est = {r.movie_id: r.raters for r in approx.approx_distinct_raters(spark, store).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    values = {}
    for r in counted_ratings(ratings).where(~F.isnan("rating")).select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    for r in approx.approx_median_rating(spark, store).collect():
        v = values[r.movie_id]
        c = len(v)
        assert r.ratings == c and r.median_rating in v
        assert sum(x < r.median_rating for x in v) <= c / 2 + 0.01 * c
        assert sum(x > r.median_rating for x in v) <= c / 2 + 0.01 * c

    counts = {r.year: r.n for r in counted_ratings(ratings).groupBy("year").agg(F.count("*").alias("n")).collect()}
    sample = approx.stratified_rating_sample(spark, store)
    got = {r.year: r.n for r in counted_ratings(sample).groupBy("year").agg(F.count("*").alias("n")).collect()}
    for year, n in counts.items():
        assert abs(got.get(year, 0) - n * 0.01) <= 3 * math.sqrt(n * 0.01) + 1
    assert sorted(map(tuple, sample.collect())) == sorted(
        map(tuple, approx.stratified_rating_sample(spark, store).collect())
    )
    assert "Exchange" not in sample._jdf.queryExecution().executedPlan().toString()
    rows, drawn = (Counter(map(repr, map(tuple, df.collect()))) for df in (ratings, sample))
    assert drawn <= rows


def test_heavy_hitters_are_exact(spark, odd):
    r = counted_ratings(tables.ratings(spark, odd)).select("year", "movie_id")
    t = counted_tags(tables.tags(spark, odd)).select("year", "movie_id")
    events = r.unionByName(t).collect()
    per_year, per_key = {}, {}
    for e in events:
        per_year[e.year] = per_year.get(e.year, 0) + 1
        per_key[(e.year, e.movie_id)] = per_key.get((e.year, e.movie_id), 0) + 1
    want = {k: v for k, v in per_key.items() if v >= 0.01 * per_year[k[0]]}
    got = {(x.year, x.movie_id): x.events for x in approx.approx_heavy_hitter_movies(spark, odd).collect()}
    assert got == want
