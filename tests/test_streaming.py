"""Streams over files that land in several pieces and in any order, with a
stop and restart between pieces, must end with the batch results."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from reelstats.plans import ingest as batch_ingest
from reelstats.plans import reports
from reelstats.operators.aggregates import rating_stats, tag_counts
from reelstats.operators.events import counted_ratings, counted_tags
from reelstats.sources import exports
from reelstats.streaming import ingest, state
from tests.compare import norm


def _rows(df):
    return sorted(norm(tuple(r)) for r in df.collect())


def _lines(spark, files):
    rows = [(f, i + 1, v) for f, values in files.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING")


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_stream_survives_restart(spark, scratch_dir):
    # Made-up export files for the test, each with a header, a blank line and a bad id.
    files = {
        f"export/ratings-{k}.csv": ["userId,movieId,rating,timestamp"]
        + [f"{u},{u % 7},{(u % 10 + 1) / 2},{959817600 + u * 1000}" for u in range(k * 50, k * 50 + 50)]
        + ["", "1,x,4.0,1", "1,1,NaN,959817600"]
        for k in range(4)
    }
    lines = _lines(spark, files)
    names = list(files)
    random.Random(1).shuffle(names)
    root = scratch_dir
    for part in (names[:2], names[2:]):
        for name in part:
            _land(lines.where(F.col("file") == name), f"{root}/landing")
        ingest.start_ingest(
            spark, "ratings", f"{root}/landing", f"{root}/table", f"{root}/bad",
            f"{root}/ck", files_per_batch=1, available_now=True,
        ).await_termination()
    got = ingest.read_ingested(spark, f"{root}/table", "ratings")
    assert _rows(got) == _rows(exports.ingest_ratings(lines))
    bad = spark.read.parquet(f"{root}/bad")
    assert bad.count() == 4 * 3  # header, blank line, bad movie id in each file


def test_rating_stats_stream_counts_each_row_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(state, "COMPACT_EVERY", 2)
    assert state.read_rating_stats(spark, f"{scratch_dir}/out").isEmpty()
    rows = [(u, u % 5, float(u % 10) / 2 + 0.5, 800000000 + (u * 7919) % 600000000) for u in range(600)]
    rows += rows[:50]  # exact repeats count again
    rows += [(1, 1, float("nan"), 900000000), (1, None, 4.0, 900000000), (1, 2, 4.0, None)]
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    for piece in range(3):
        _land(df.where(F.pmod(F.col("user_id"), F.lit(3)) == piece), f"{scratch_dir}/in")
        state.start_rating_stats(
            spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck",
            files_per_batch=1, available_now=True,
        ).awaitTermination()
    got = state.read_rating_stats(spark, f"{scratch_dir}/out")
    assert _rows(got) == _rows(rating_stats(counted_ratings(df)))
    # The first two batches are read from the table saved after them.
    read = spark.read.parquet(f"{scratch_dir}/out/changes").groupBy("batch_id").count()
    assert {r.batch_id for r in read.collect()} == {0, 1, 2}
    saved = spark.read.parquet(f"{scratch_dir}/out/compacted/v=1")
    rest = spark.read.parquet(f"{scratch_dir}/out/changes/batch_id=2")
    assert state.published_rows(spark, f"{scratch_dir}/out", state.STATS).count() == saved.count() + rest.count()


def test_top_movies_stream_without_counted_rows(spark, scratch_dir):
    catalog = spark.createDataFrame([(1, "A", "Drama")], "movie_id BIGINT, title STRING, genres STRING")
    assert state.read_top_movies(spark, f"{scratch_dir}/out").isEmpty()
    rows = [([(1, None, 4.0, 900000000)], []), ([(1, 1, 4.0, 900000000)], [(1, 900000000)])]
    for ratings, found in rows:
        _land(spark.createDataFrame(ratings, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"), f"{scratch_dir}/r")
        os.makedirs(f"{scratch_dir}/t", exist_ok=True)
        state.start_top_movies(
            spark, f"{scratch_dir}/r", f"{scratch_dir}/t", catalog, f"{scratch_dir}/out",
            f"{scratch_dir}/ck", files_per_batch=1, available_now=True,
        ).awaitTermination()
        assert state.read_top_movies(spark, f"{scratch_dir}/out").count() == len(found)


def test_daily_activity_waits_for_the_slower_input(spark, scratch_dir):
    start = 10_000 * 86400
    # Day of each event by file: ratings run ahead of tags.
    rated = [[0, 0, 1, 3], [4, 6, 8], [9, 12], [20]]
    tagged = [[0, 0], [0, 1], [1, 2, 2], [5, 5]]
    for files, folder, columns in (
        (rated, "r", "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"),
        (tagged, "t", "user_id BIGINT, movie_id BIGINT, tag STRING, ts BIGINT"),
    ):
        for days in files:
            value = 4.0 if folder == "r" else "t"
            _land(spark.createDataFrame([(1, 1, value, start + day * 86400) for day in days], columns), f"{scratch_dir}/{folder}")
    for _ in range(2):  # the second run closes what the last files let pass
        state.start_daily_activity(
            spark, f"{scratch_dir}/r", f"{scratch_dir}/t", f"{scratch_dir}/out", f"{scratch_dir}/ck",
            files_per_batch=1, available_now=True,
        ).awaitTermination()
    got = {(r.day.toordinal() - 719163 - 10_000): (r.ratings, r.tags) for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    # Tags have reached day 5, so with a day to spare every day up to 3 is closed.
    every = {day: (sum(rated, []).count(day), sum(tagged, []).count(day)) for day in range(4)}
    assert got == every


def test_catalog_upsert_ignores_arrival_order(spark, scratch_dir):
    catalog = spark.createDataFrame(
        [(1, "Old One (1990)", "Drama"), (2, "Old Two (1991)", "Comedy"), (2, "Old Two (1991)", "Comedy"),
         (3, None, "Horror")],
        "movie_id BIGINT, title STRING, genres STRING",
    )
    # Made-up catalog exports for the test, one with a malformed line.
    files = {
        "a.csv": ["movieId,title,genres", "1,New One A (1990),Drama", "4,Four (2000),War"],
        "b.csv": ["movieId,title,genres", "1,New One B (1990),Drama|War", "bad line"],
        "c.csv": ["movieId,title,genres", "4,Four C (2000),War", "4,Four C2 (2000),War"],
    }
    lines = _lines(spark, files)
    want = _rows(batch_ingest.merge_catalog(catalog, lines))
    for order in (["c.csv", "a.csv", "b.csv"], ["b.csv", "c.csv", "a.csv"]):
        root = os.path.join(scratch_dir, "".join(order))
        for name in order:
            _land(lines.where(F.col("file") == name), f"{root}/landing")
            state.start_catalog_upsert(
                spark, catalog, f"{root}/landing", f"{root}/out", f"{root}/ck",
                files_per_batch=1, available_now=True,
            ).awaitTermination()
        assert _rows(state.read_catalog(spark, f"{root}/out")) == want
        quarantined = spark.read.parquet(f"{root}/out/quarantine")
        assert quarantined.count() == 4  # three headers and one bad line


def test_top_movies_stream_matches_batch(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(state, "COMPACT_EVERY", 1)
    rng = random.Random(5)
    ratings = [(rng.randrange(50), rng.randrange(12), 4.0, rng.randrange(820000000, 1000000000)) for _ in range(800)]
    tags = [(rng.randrange(50), rng.randrange(14), "t", rng.randrange(820000000, 1000000000)) for _ in range(300)]
    r = spark.createDataFrame(ratings, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    t = spark.createDataFrame(tags, "user_id BIGINT, movie_id BIGINT, tag STRING, ts BIGINT")
    catalog = spark.createDataFrame(
        [(m, f"Movie {m}", "Drama") for m in range(12)] + [(3, "Movie 3 again", "Drama")],
        "movie_id BIGINT, title STRING, genres STRING",
    )
    for piece in range(2):
        _land(r.where(F.pmod("user_id", F.lit(2)) == piece), f"{scratch_dir}/r")
        _land(t.where(F.pmod("user_id", F.lit(2)) == piece), f"{scratch_dir}/t")
        state.start_top_movies(
            spark, f"{scratch_dir}/r", f"{scratch_dir}/t", catalog, f"{scratch_dir}/out",
            f"{scratch_dir}/ck", n=3, files_per_batch=1, available_now=True,
        ).awaitTermination()
    got = state.read_top_movies(spark, f"{scratch_dir}/out")
    want = reports.top_movies_per_year(
        catalog, rating_stats(counted_ratings(r)), tag_counts(counted_tags(t)), 3
    )
    assert _rows(got) == _rows(want)


def test_sessions_stream_emits_closed_sessions_once(spark, scratch_dir):
    base = 1_000_000_000
    rows = [(1, 1, 4.0, base + s) for s in (0, 600, 1200, 5000, 5100)]
    rows += [(2, 1, 4.0, base + s) for s in (0, 2000)]
    rows += [(3, 1, 4.0, base + 100_000)]  # moves the watermark past the others
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    _land(df.where("user_id < 3"), f"{scratch_dir}/in")
    state.start_user_sessions(
        spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck",
        files_per_batch=1, available_now=True,
    ).awaitTermination()
    _land(df.where("user_id = 3"), f"{scratch_dir}/in")
    for _ in range(2):  # a second run lets the advanced watermark close the sessions
        state.start_user_sessions(
            spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck",
            files_per_batch=1, available_now=True,
        ).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert got == [
        (1, base, base + 1200, 3),
        (1, base + 5000, base + 5100, 2),
        (2, base, base, 1),
        (2, base + 2000, base + 2000, 1),
    ]


def test_state_is_kept_on_disk(spark, scratch_dir):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    df = spark.createDataFrame([(1, 1, 4.0, 900000000)], "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    _land(df, f"{scratch_dir}/in")
    for name, start in (("stats", state.start_rating_stats), ("sessions", state.start_user_sessions)):
        query = start(spark, f"{scratch_dir}/in", f"{scratch_dir}/{name}", f"{scratch_dir}/{name}_ck", available_now=True)
        query.awaitTermination()
        stores = [s for p in query.recentProgress for s in p.stateOperators]
        assert stores and all("rocksdbPutCount" in s.customMetrics for s in stores)
    assert spark.conf.get(setting) == before
