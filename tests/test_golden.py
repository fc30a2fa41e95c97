"""A small hand-made export, run through the whole job and all three report
formats, compared byte for byte with the expected files."""

from __future__ import annotations

import glob
import os

import pytest

from reelstats.operators.ranking import CUT, KEEP
from reelstats.plans import report_job
from reelstats.sources import sinks

# A made-up export for the test: titles, ratings and tags are invented.
MOVIES = """movieId,title,genres
1,Paper Moons (1995),Adventure|Comedy
2,"Long Road, The (1996)",Drama
3,Up/Down (1997),Action|Drama
4,Untitled Reel (1998),(no genres listed)
5,"Say ""When"" (1999)",Comedy|Drama
6,Never Seen (2000),Horror"""

RATINGS = """userId,movieId,rating,timestamp
1,1,4.0,959817600
2,1,3.0,959817600
3,1,3.5,978305400
1,2,2.5,959817600
2,2,2.5,959817600
3,2,5.0,991353600
1,3,4.5,959817600
2,3,4.0,991353600
1,4,5.0,991353600
1,5,4.0,991353600
2,5,3.5,991353600
1,99,5.0,991353600
2,99,5.0,991353600
3,99,4.5,991353600
4,99,4.0,1054425600"""

TAGS = """userId,movieId,tag,timestamp
1,3,"twisty, fun",959817600
1,99,lost,991353600
1,5,quotable,991353600
2,6,creepy,1022889600
2,6,creepy,1022889600"""

P1_JSON = """{"genre":"Comedy","num":2}
{"genre":"Drama","num":2}
{"genre":"Action","num":1}
{"genre":"Adventure","num":1}
"""

P2_JSON_KEEP = """{"year":2000,"movies":[{"tot":3,"title":"Paper Moons (1995)"},{"tot":2,"title":"Up/Down (1997)"},{"tot":2,"title":"Long Road, The (1996)"}]}
{"year":2001,"movies":[{"tot":3,"title":"Say \\"\\"When\\"\\" (1999)"}]}
{"year":2002,"movies":[{"tot":2,"title":"Never Seen (2000)"}]}
"""

P1_DELIMITED = "Comedy\t2\nDrama\t2\nAction\t1\nAdventure\t1\n"

P2_DELIMITED_CUT = """2000\tPaper Moons (1995)|3//Long Road, The (1996)|2
2001\tSay ""When"" (1999)|3
2002\tNever Seen (2000)|2
"""

P1_TUPLES = "(Comedy,2)\n(Drama,2)\n(Action,1)\n(Adventure,1)\n"

P2_TUPLES_CUT = """(2000,List((Paper Moons (1995),3), (Long Road, The (1996),2)))
(2001,List((Say ""When"" (1999),3)))
(2002,List((Never Seen (2000),2)))
"""


def _lines(spark, text, file):
    rows = [(file, i + 1, v) for i, v in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING")


def _inputs(spark):
    return (
        _lines(spark, MOVIES, "movies.csv"),
        _lines(spark, RATINGS, "ratings.csv"),
        _lines(spark, TAGS, "tags.csv"),
    )


def _file_text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert len(parts) == 1, parts
    with open(parts[0], encoding="utf-8") as fh:
        return fh.read()


@pytest.mark.parametrize("fmt,ties,p1,p2", [
    (sinks.JSON, KEEP, P1_JSON, P2_JSON_KEEP),
    (sinks.DELIMITED, CUT, P1_DELIMITED, P2_DELIMITED_CUT),
    (sinks.TUPLES, CUT, P1_TUPLES, P2_TUPLES_CUT),
])
def test_report_files(spark, scratch_dir, fmt, ties, p1, p2):
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):  # the second run replaces the first
        rows = report_job.run_reports(spark, *_inputs(spark), out, n=2, ties=ties, fmt=fmt)
    assert _file_text(os.path.join(out, "query1")) == p1
    assert _file_text(os.path.join(out, "query2")) == p2
    got = sorted((r.report, r.line_no, r.value) for r in rows.collect())
    want = [("query1", i + 1, v) for i, v in enumerate(p1.splitlines())]
    want += [("query2", i + 1, v) for i, v in enumerate(p2.splitlines())]
    assert got == sorted(want)


def test_staged_chain_matches_and_saves_stages(spark, scratch_dir):
    out = os.path.join(scratch_dir, "staged")
    rows = report_job.run_staged_reports(spark, *_inputs(spark), out, n=2)
    assert _file_text(os.path.join(out, "query1")) == P1_DELIMITED
    assert _file_text(os.path.join(out, "query2")) == P2_DELIMITED_CUT
    assert rows.count() == 7
    stats = {
        (r.movie_id, r.year): (r.rating_sum, r.num)
        for r in report_job.stage_rows(spark, out, "rating_stats").collect()
    }
    assert stats[(2, 2000)] == (5.0, 2) and stats[(99, 2003)] == (4.0, 1)
    averages = {r.movie_id: r.avg_rating for r in report_job.stage_rows(spark, out, "averages").collect()}
    assert averages[2] == pytest.approx(10 / 3)
    top = {(r.year, r.movie_id) for r in report_job.stage_rows(spark, out, "top_cut").collect()}
    assert (2001, 99) in top and (2000, 3) not in top
    for name in report_job.STAGES:
        assert report_job.stage_complete(spark, os.path.join(out, "stages", name))


def test_resume_rebuilds_unfinished_stages(spark, scratch_dir):
    out = os.path.join(scratch_dir, "staged")
    first = sorted(report_job.run_staged_reports(spark, *_inputs(spark), out, n=2).collect())
    chain = report_job.StageChain(spark, out, resume=False)
    # A stop during "activity": its marker is cleared and its rows are cut short.
    report_job.clear_marker(spark, chain.path("activity"))
    spark.createDataFrame([(1, 2000, 1)], "movie_id BIGINT, year INT, tot BIGINT").write.mode(
        "overwrite"
    ).parquet(chain.path("activity"))
    resumed = report_job.run_staged_reports(spark, *_inputs(spark), out, n=2, resume=True)
    assert sorted(resumed.collect()) == first
    again = report_job.run_staged_reports(spark, *_inputs(spark), out, n=2, resume=True)
    assert sorted(again.collect()) == first


def _stage_runs(spark, out):
    chain = report_job.StageChain(spark, out, resume=True)
    return {name: report_job._read_marker(spark, chain.path(name)).run for name in report_job.STAGES}


def test_resume_rebuilds_only_what_changed(spark, scratch_dir):
    out = os.path.join(scratch_dir, "staged")
    report_job.run_staged_reports(spark, *_inputs(spark), out, n=2)
    before = _stage_runs(spark, out)
    report_job.clear_marker(spark, report_job.StageChain(spark, out, resume=False).path("averages"))
    report_job.run_staged_reports(spark, *_inputs(spark), out, n=2, resume=True)
    after = _stage_runs(spark, out)
    assert {name for name in before if before[name] != after[name]} == {"averages", "qualified_genres"}

    # Another threshold gives the rows of a fresh run, not those saved before.
    resumed = report_job.run_staged_reports(spark, *_inputs(spark), out, threshold=4.5, n=2, resume=True)
    fresh = report_job.run_staged_reports(spark, *_inputs(spark), os.path.join(scratch_dir, "new"), threshold=4.5, n=2)
    assert sorted(resumed.collect()) == sorted(fresh.collect())
    last = _stage_runs(spark, out)
    assert {name for name in last if last[name] != after[name]} == {"qualified_genres"}


def test_rerun_with_other_options_and_exports(spark, scratch_dir):
    """Whatever ran before in a folder, the rows are those of a first run there."""
    movies, ratings, tags = _inputs(spark)
    fewer = ratings.where("line_no != 5")
    other = movies.where("line_no < 6").unionByName(_lines(spark, "6,Seen Twice (2000),Comedy", "movies.csv"))
    shared = os.path.join(scratch_dir, "shared")
    runs = [
        ((movies, ratings, tags), {"n": 2, "ties": CUT, "fmt": sinks.DELIMITED}, set(report_job.STAGES)),
        ((other, ratings, tags), {"n": 1, "ties": KEEP, "fmt": sinks.TUPLES}, {"qualified_genres", "top_cut", "titled"}),
        ((movies, fewer, tags), {"n": 2, "ties": CUT, "fmt": sinks.JSON}, set(report_job.STAGES)),
    ]
    before = dict.fromkeys(report_job.STAGES)
    for number, (lines, options, changed) in enumerate(runs):
        again = report_job.run_staged_reports(spark, *lines, shared, resume=True, **options)
        first = report_job.run_reports(spark, *lines, os.path.join(scratch_dir, str(number)), **options)
        assert sorted(again.collect()) == sorted(first.collect())
        after = _stage_runs(spark, shared)
        assert {name for name in after if before[name] != after[name]} == changed
        before = after


def test_rerun_equals_the_plain_job_with_the_same_options(spark, sf0001, scratch_dir):
    lines = report_job._store_lines(spark, sf0001)
    plain = report_job.run_reports(spark, *lines, scratch_dir, threshold=4.0, n=5)
    assert sorted(report_job.rerun_reports_with_options(spark, sf0001).collect()) == sorted(plain.collect())


def test_time_zone_moves_the_year_boundary(spark, scratch_dir):
    out = os.path.join(scratch_dir, "rome")
    rows = report_job.run_reports(spark, *_inputs(spark), out, n=2, tz="Europe/Rome")
    q2 = [r.value for r in rows.where("report = 'query2'").orderBy("line_no").collect()]
    # 978305400 is 2000-12-31 23:30 UTC, already 2001 in Rome.
    assert q2[0].startswith('{"year":2000,"movies":[{"tot":2,"title":"Up/Down (1997)"}')
