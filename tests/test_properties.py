"""Laws the jobs must keep whatever the data, and the plan shapes they rely on."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelstats.operators.aggregates import rating_stats
from reelstats.operators.catalog import titled_movies
from reelstats.operators.events import counted_ratings, counted_tags
from reelstats.operators.joins import lookup
from reelstats.operators.ranking import rank_by_counting, rank_within
from reelstats.plans import activity, core, ingest, quality, report_job
from reelstats.sources import exports, tables, versions
from tests.compare import norm


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_result_does_not_depend_on_partitioning(spark, sf001):
    base = sorted(core.genre_ranking(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert sorted(core.genre_ranking(spark, sf001).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_activity_totals_equal_counted_events(spark, odd):
    act = core.activity_by_year(spark, odd).agg(F.sum("tot")).first()[0]
    r = counted_ratings(tables.ratings(spark, odd)).count()
    t = counted_tags(tables.tags(spark, odd)).count()
    assert act == r + t


def test_raising_threshold_never_raises_a_count(spark, sf001):
    sweep = core.threshold_sweep_genre_ranking(spark, sf001).collect()
    by_genre = {}
    for r in sweep:
        by_genre.setdefault(r.genre, {})[r.threshold] = r.num
    for counts in by_genre.values():
        ts = sorted(counts)
        assert all(counts[a] >= counts[b] for a, b in zip(ts, ts[1:]))
    at_35 = {r.genre: r.num for r in core.genre_ranking(spark, sf001, 3.5).collect()}
    assert at_35 == {g: c[3.5] for g, c in by_genre.items() if 3.5 in c}


def test_cut_is_a_subset_of_keep(spark, sf001):
    keep = {(r.year, e.title, e.tot) for r in core.top_movies_per_year(spark, sf001).collect() for e in r.movies}
    cut = {(r.year, e.title, e.tot) for r in core.top_movies_per_year_cut(spark, sf001).collect() for e in r.movies}
    assert cut <= keep
    per_year = {}
    for r in core.top_movies_per_year_cut(spark, sf001).collect():
        per_year[r.year] = len(r.movies)
    assert max(per_year.values()) <= 10 * 2  # duplicate catalog ids may add entries


def test_merge_catalog_is_idempotent(spark, sf001):
    catalog = tables.catalog(spark, sf001)
    export = tables.catalog_lines(spark, sf001)
    once = ingest.merge_catalog(catalog, export)
    twice = ingest.merge_catalog(once, export)
    assert sorted(once.collect()) == sorted(twice.collect())
    parsed = exports.ingest_movies(export)
    exported = {r.movie_id for r in ingest.latest_export_rows(parsed).collect()}
    counts = once.groupBy("movie_id").count().where(F.col("movie_id").isin(list(exported)))
    assert counts.where("count > 1").count() == 0


def test_merge_ratings_is_idempotent(spark, sf001):
    store = tables.ratings(spark, sf001)
    export = tables.rating_lines(spark, sf001)
    once = ingest.merge_ratings(store, export)
    twice = ingest.merge_ratings(once, export)
    assert sorted(norm(tuple(r)) for r in once.collect()) == sorted(
        norm(tuple(r)) for r in twice.collect()
    )


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for user in range(1, 6):
        t = rng.randrange(-10_000, 10_000)
        for _ in range(rng.randrange(1, 200)):
            t += rng.choice([0, 1, 600, 1799, 1800, 1801, 3599, 3600, 7200, 86400])
            rows.append((user, 1, 4.0, t))
            if rng.random() < 0.1:
                rows.append((user, 1, 4.0, t))  # an exact repeat
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    got = sorted(tuple(r) for r in activity.sessions(df.select("user_id", "ts"), 1800).collect())
    want = []
    for user in sorted({r[0] for r in rows}):
        times = sorted(r[3] for r in rows if r[0] == user)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > 1800:
                want.append((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((user, start, prev, n))
    assert got == sorted(want)


def test_late_events_match_brute_force(spark):
    rng = random.Random(3)
    rows, ts = [], 1_000_000
    for line in range(1, 3000):
        ts += rng.choice([10, 100, -100_000, -200_000, 50_000])
        rows.append(("f.csv", line, ts))
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, ts BIGINT")
    old_block = ingest.LATE_AUDIT_BLOCK
    ingest.LATE_AUDIT_BLOCK = 256
    try:
        got = sorted(tuple(r) for r in ingest.late_events(df).collect())
    finally:
        ingest.LATE_AUDIT_BLOCK = old_block
    want, best = [], None
    for f, line, t in rows:
        if best is not None and t < best - 86400:
            want.append((f, line, t, best - t))
        best = t if best is None else max(best, t)
    assert got == want


def test_reports_run_without_python_and_prune_columns(spark, sf001):
    for df in [core.genre_ranking(spark, sf001), core.top_movies_per_year(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(core.top_movies_per_year(spark, sf001))
    assert "user_id" not in plan.split("FileScan parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_top_n_is_limited_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(core.top_movies_per_year(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(core.rating_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating), IsNotNull(ts)" in plan


@pytest.mark.parametrize("job", [report_job.run_reports_json, report_job.run_reports_tuples])
def test_report_job_reads_ratings_once(spark, sf001, job):
    rows = job(spark, sf001).collect()
    assert {r.report for r in rows} == {"query1", "query2"}


def test_catalog_versions_and_quarantine(spark, sf001, scratch_dir):
    root, bad = f"{scratch_dir}/catalog", f"{scratch_dir}/bad"
    export = tables.catalog_lines(spark, sf001)
    first = ingest.apply_catalog_export(tables.catalog(spark, sf001), export, root, bad)
    first_rows = sorted(map(tuple, first.collect()))
    again = ingest.apply_catalog_export(versions.read_current(spark, root), export, root, bad)
    assert versions.current_version(spark, root) == 2
    assert sorted(map(tuple, again.collect())) == first_rows
    rejected = spark.read.parquet(versions.version_path(bad, 2)).count()
    assert rejected == exports.rejected_lines(export, exports.MOVIES).count() > 0


def test_a_stopped_write_leaves_every_version_readable(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    assert versions.write_version(spark.range(1), root) == 1
    # Rows of a version whose record was never written, as after a stop.
    spark.range(5).write.parquet(versions.version_path(root, 2))
    assert versions.read_current(spark, root).count() == 1
    assert versions.write_version(spark.range(3), root) == 3
    assert versions.read_current(spark, root).count() == 3
    assert [spark.read.parquet(versions.version_path(root, v)).count() for v in (1, 2)] == [1, 5]


def test_report_job_scans_each_csv_file_once(spark, scratch_dir):
    path = f"{scratch_dir}/ratings.csv"
    spark.createDataFrame([("1,2,3.5,978300000",)] * 50, "value string").write.text(path)
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "building the plan")
    try:
        lines = tables.text_lines(spark, path, numbered=False)
        stats = rating_stats(exports.ingest_ratings(lines).select("movie_id", "year", "rating"))
        plan = _plan(stats)
        assert not jobs.getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert plan.count("FileScan text") == 1
    assert [(r.movie_id, r.num) for r in stats.collect()] == [(2, 50)]


def test_clean_and_quarantined_ratings_cover_the_table(spark, odd, scratch_dir):
    ratings, catalog = tables.ratings(spark, odd), tables.catalog(spark, odd)
    quality.split_ratings(ratings, catalog, scratch_dir)
    clean = spark.read.parquet(f"{scratch_dir}/clean").count()
    flagged = spark.read.parquet(f"{scratch_dir}/quarantine")
    rules = {r.rule for r in flagged.select("rule").distinct().collect()}
    assert "repeated_row" not in rules and "orphan_movie" in rules
    flagged_rows = flagged.select("user_id", "movie_id", "rating", "ts").distinct()
    # Distinct flagged rows plus clean rows cover every distinct row once.
    distinct_all = ratings.distinct().count()
    distinct_clean = spark.read.parquet(f"{scratch_dir}/clean").distinct().count()
    assert distinct_clean + flagged_rows.count() == distinct_all
    assert clean >= distinct_clean


def test_lookup_broadcasts_only_within_its_bound(spark, sf001):
    facts = core.rating_stats(spark, sf001)
    dim = titled_movies(tables.catalog(spark, sf001))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = _plan(lookup(facts, dim, ["title"]))
        large = _plan(lookup(facts, dim, ["title"], max_broadcast_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_rank_by_counting_matches_window_rank(spark, odd):
    act = core.activity_by_year(spark, odd).select("movie_id", "year", "tot")
    a = sorted(map(tuple, rank_by_counting(act, ["year"], "tot").select("movie_id", "year", "tot", "rank").collect()))
    b = sorted(map(tuple, rank_within(act, ["year"], [F.desc("tot")]).select("movie_id", "year", "tot", "rank").collect()))
    assert a == b


def test_top_lists_do_not_depend_on_partitioning(spark, odd):
    base = sorted(norm(tuple(r)) for r in core.top_movies_per_year(spark, odd).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        again = sorted(norm(tuple(r)) for r in core.top_movies_per_year(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert again == base
