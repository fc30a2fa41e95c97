"""Reports from saved totals against both reports computed afresh."""

from __future__ import annotations

import itertools
import json

import pytest

from reelstats.operators.aggregates import rating_stats, tag_counts
from reelstats.operators.events import counted_ratings, counted_tags
from reelstats.plans import ingest, refresh, reports
from reelstats.sources import exports, sinks, tables, versions


def lines_of(rows):
    return {(r.report, r.line_no): json.loads(r.value) for r in rows.collect()}


def afresh(spark, history, export_lines, output):
    """Both reports over the history's rows and the exports' rows in one go."""
    catalog, ratings, tags = history
    movie_lines, rating_lines, tag_lines = export_lines
    merged = ingest.merge_catalog(catalog, movie_lines)
    columns = ["movie_id", "year"]
    every = counted_ratings(ratings).select(*columns, "rating").unionByName(
        exports.ingest_ratings(rating_lines).select(*columns, "rating")
    )
    tagged = counted_tags(tags).select(columns).unionByName(exports.ingest_tags(tag_lines).select(columns))
    stats = rating_stats(every)
    sinks.write_genre_report(reports.genre_ranking(merged, stats), f"{output}/query1")
    sinks.write_year_report(reports.top_movies_per_year(merged, stats, tag_counts(tagged)), f"{output}/query2")
    return lines_of(sinks.read_report(spark, f"{output}/query1", "query1").unionByName(
        sinks.read_report(spark, f"{output}/query2", "query2")
    ))


@pytest.mark.parametrize("store", ["sf0001", "odd"])
def test_refreshed_reports_equal_fresh_ones(spark, request, scratch_dir, store):
    store = request.getfixturevalue(store)
    history = tables.catalog(spark, store), tables.ratings(spark, store), tables.tags(spark, store)
    lines = tables.catalog_lines(spark, store), tables.rating_lines(spark, store), tables.tag_lines(spark, store)
    assert lines_of(refresh.refresh_reports_with_export(spark, store)) == afresh(spark, history, lines, scratch_dir)


# Made-up history and export files; the two catalog files disagree about movie 2.
CATALOG = [(1, "One (1990)", "Drama"), (2, "Two (1991)", "Comedy"), (2, "Two again (1991)", "Comedy")]
RATINGS = [(1, 1, 4.0, 10**9), (2, 2, 3.0, 10**9), (3, 2, None, 10**9)]
TAGS = [(1, 1, "good", 10**9)]
FILES = {
    "movies": {
        "m1.csv": ["movieId,title,genres", "2,Second (1991),Comedy|Drama", "3,Third (1992),Action"],
        "m2.csv": ["2,Two at last (1991),Action", "broken"],
    },
    "ratings": {
        "r1.csv": ["7,3,5.0,1000000000", "8,2,4.5,1000000000", "9,2,x,1000000000"],
        "r2.csv": ["7,3,5.0,1000000000", "7,1,1.0,1100000000"],
    },
    "tags": {"t1.csv": ["7,3,fine,1000000000", "7,3,fine,1000000000"]},
}


def given(spark, names):
    """The lines of the named files, one table per source."""
    schema = "file string, line_no bigint, value string"
    return [
        spark.createDataFrame(
            [(name, i + 1, value) for name, lines in files.items() if name in names for i, value in enumerate(lines)],
            schema,
        )
        for files in FILES.values()
    ]


@pytest.fixture()
def history(spark):
    return (
        spark.createDataFrame(CATALOG, tables.SCHEMAS[tables.CATALOG]),
        spark.createDataFrame(RATINGS, tables.SCHEMAS[tables.RATINGS]),
        spark.createDataFrame(TAGS, tables.SCHEMAS[tables.TAGS]),
    )


ALL = ["m1.csv", "m2.csv", "r1.csv", "r2.csv", "t1.csv"]


def test_order_and_repetition_of_files_do_not_matter(spark, history, scratch_dir):
    expected = afresh(spark, history, given(spark, ALL), f"{scratch_dir}/afresh")
    orders = [[ALL], [["m2.csv", "r2.csv"], ["m1.csv", "r1.csv", "t1.csv"], ALL]]
    for number, batches in enumerate(orders):
        root = f"{scratch_dir}/{number}"
        refresh.start_totals(*history, root)
        new = [refresh.apply_exports(*given(spark, batch), root) for batch in batches]
        assert sum(new) == len(ALL)
        assert lines_of(refresh.write_reports(spark, root, f"{root}/reports")) == expected
        dropped = sorted(r.value for r in refresh.read_quarantine(spark, root).collect())
        assert dropped == ["9,2,x,1000000000", "broken", "movieId,title,genres"]


@pytest.mark.parametrize("written", [1, 4])
def test_a_run_that_stops_counts_no_file_twice(spark, history, scratch_dir, monkeypatch, written):
    """The run stops after ``written`` of the four tables, or before the record."""
    expected = afresh(spark, history, given(spark, ALL), f"{scratch_dir}/afresh")
    refresh.start_totals(*history, scratch_dir)
    refresh.apply_exports(*given(spark, ["r1.csv", "m1.csv"]), scratch_dir)

    tables_of = versions.write_tables

    def stopping(parts, root):
        complete = dict(itertools.islice(parts.items(), written))
        version = versions.current_version(spark, root) + 1
        for name, df in complete.items():
            df.write.parquet(f"{versions.version_path(root, version)}/{name}")
        raise RuntimeError("stopped")

    monkeypatch.setattr(versions, "write_tables", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.apply_exports(*given(spark, ALL), scratch_dir)
    monkeypatch.setattr(versions, "write_tables", tables_of)

    assert refresh.apply_exports(*given(spark, ALL), scratch_dir) == 3
    assert refresh.apply_exports(*given(spark, ALL), scratch_dir) == 0
    assert lines_of(refresh.write_reports(spark, scratch_dir, f"{scratch_dir}/reports")) == expected


def test_refresh_does_not_read_the_history(spark, history, scratch_dir):
    refresh.start_totals(*history, scratch_dir)
    totals = refresh.read_totals(spark, scratch_dir, "ratings")
    assert totals.count() == 2
    assert all("/totals/v=1/ratings/" in file for file in totals.inputFiles())
