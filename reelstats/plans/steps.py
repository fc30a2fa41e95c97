"""Each step of the two reports as a job of its own over a store.

The reports are short chains of relations: counted ratings, per-movie and
per-year stats, averages, qualifying movies, their genre tokens and counts;
activity per movie and year, its ranks, the top rows, their titles and the
nested yearly lists. These jobs return one relation each, over the whole
tables, so any intermediate result can be inspected or reused. Ordered
relations carry a ``pos`` column, since a DataFrame's row order is not kept
by most consumers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions.catalog import has_listed_genres
from reelstats.functions.text import field, parse_double, parse_long, strip_outer_quotes
from reelstats.functions.time import utc_year
from reelstats.operators.aggregates import activity, average_ratings, qualified_movies
from reelstats.operators.catalog import movie_genres, titled_movies
from reelstats.operators.events import counted_ratings
from reelstats.operators.joins import lookup, semi_join
from reelstats.operators.ranking import CUT, KEEP, top_n
from reelstats.plans import core, reports
from reelstats.sources import exports, sinks, tables, workspace


def drop_malformed_rows(spark: SparkSession, store: str) -> DataFrame:
    """Rating rows with every required field (movie, rating, a representable
    time): user_id, movie_id, rating, ts."""
    return counted_ratings(tables.ratings(spark, store), "user_id").select(
        "user_id", "movie_id", "rating", "ts"
    )


def project_columns(spark: SparkSession, store: str) -> DataFrame:
    """The ratings relation the reports read: movie_id, year, rating."""
    return counted_ratings(tables.ratings(spark, store)).select("movie_id", "year", "rating")


def filter_listed_genres(spark: SparkSession, store: str) -> DataFrame:
    """Catalog rows that take part in the genre ranking: movie_id, title,
    genres (title and genres present, genres not the no-genre marker)."""
    catalog = tables.catalog(spark, store)
    return catalog.where(has_listed_genres("title", "genres")).select("movie_id", "title", "genres")


def _qualified(spark: SparkSession, store: str, threshold: float) -> DataFrame:
    return qualified_movies(average_ratings(core.load_movie_totals(spark, store)), threshold)


def semi_join_qualified(
    spark: SparkSession, store: str, threshold: float = reports.DEFAULT_THRESHOLD
) -> DataFrame:
    """movie_id, genres of every listed catalog row whose movie qualifies."""
    listed = filter_listed_genres(spark, store)
    return semi_join(listed, _qualified(spark, store, threshold)).select("movie_id", "genres")


def join_genres(
    spark: SparkSession, store: str, threshold: float = reports.DEFAULT_THRESHOLD
) -> DataFrame:
    """movie_id, avg_rating, genre: qualifying movies joined to their tokens."""
    genres = movie_genres(tables.catalog(spark, store))
    qualified = _qualified(spark, store, threshold).select("movie_id", "avg_rating")
    return qualified.join(genres, "movie_id").select("movie_id", "avg_rating", "genre")


def avg_rating(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, avg_rating: all-time averages from the yearly stats."""
    return average_ratings(core.load_stats(spark, store)).select("movie_id", "avg_rating")


def genre_counts(
    spark: SparkSession, store: str, threshold: float = reports.DEFAULT_THRESHOLD
) -> DataFrame:
    """genre, num: qualifying-movie tokens per genre, unordered."""
    return reports.qualified_genre_rows(
        tables.catalog(spark, store), core.load_movie_totals(spark, store), threshold
    ).groupBy("genre").agg(F.count("*").alias("num"))


def sort_genres(
    spark: SparkSession, store: str, threshold: float = reports.DEFAULT_THRESHOLD
) -> DataFrame:
    """pos, genre, num: the genre ranking with its 1-based position
    (num descending, then genre)."""
    counts = genre_counts(spark, store, threshold)
    w = Window.orderBy(F.desc("num"), F.asc("genre"))
    return counts.select(F.row_number().over(w).alias("pos"), "genre", "num")


def union_counts(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, year, num: the rating counts and tag counts per movie and
    year, one after the other (a key on both sides gives two rows)."""
    stats = core.load_stats(spark, store).select("movie_id", "year", "num")
    return stats.unionByName(core.load_tag_counts(spark, store))


def activity_counts(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, year, tot: ratings plus tags per movie and year."""
    return activity(core.load_stats(spark, store), core.load_tag_counts(spark, store)).select(
        "movie_id", "year", "tot"
    )


def _ranked(spark: SparkSession, store: str, n: int, ties: str) -> DataFrame:
    return top_n(
        activity_counts(spark, store), n, ["year"], [F.desc("tot")], ties=ties,
        tie_breakers=[F.asc("movie_id")],
    ).select("movie_id", "year", "tot", "rank")


def top_n_with_ties(spark: SparkSession, store: str, n: int = reports.DEFAULT_N) -> DataFrame:
    """movie_id, year, tot, rank: activity rows ranked at most ``n`` in their
    year, ties kept."""
    return _ranked(spark, store, n, KEEP)


def top_n_exact(spark: SparkSession, store: str, n: int = reports.DEFAULT_N) -> DataFrame:
    """movie_id, year, tot, rank: exactly the first ``n`` activity rows of
    each year, equal counts ordered by movie id."""
    return _ranked(spark, store, n, CUT)


def join_titles(spark: SparkSession, store: str, n: int = reports.DEFAULT_N) -> DataFrame:
    """year, movie_id, title, tot: the top rows (ties kept) with one entry per
    catalog row, after the cut."""
    top = top_n_with_ties(spark, store, n).drop("rank")
    return reports.titled_entries(top, tables.catalog(spark, store))


def broadcast_lookup(spark: SparkSession, store: str, n: int = reports.DEFAULT_N) -> DataFrame:
    """year, movie_id, title, tot: the same entries as ``join_titles``, with
    the titles added by a size-checked broadcast of the catalog."""
    top = top_n_with_ties(spark, store, n).drop("rank")
    return lookup(top, titled_movies(tables.catalog(spark, store)), ["title"]).select(
        "year", "movie_id", "title", "tot"
    )


def collect_by_year(spark: SparkSession, store: str, n: int = reports.DEFAULT_N) -> DataFrame:
    """year, movies: each year's titled top entries nested in one list
    (ordered, so that the lists are stable)."""
    return reports.nest_by_year(join_titles(spark, store, n))


def sort_years(spark: SparkSession, store: str, n: int = reports.DEFAULT_N) -> DataFrame:
    """pos, year, movies: the yearly lists with their 1-based position."""
    lists = collect_by_year(spark, store, n)
    w = Window.orderBy("year")
    return lists.select(F.row_number().over(w).alias("pos"), "year", "movies")


def format_movie_lists(spark: SparkSession, store: str, n: int = reports.DEFAULT_N) -> DataFrame:
    """year, movies: each year's list (cut at ``n``) rendered as text,
    ``title|tot`` entries joined by ``//``."""
    lists = core.top_movies_per_year(spark, store, n, CUT)
    rendered = F.array_join(
        F.transform("movies", lambda e: F.concat(e["title"], F.lit("|"), e["tot"].cast("string"))),
        "//",
    )
    return lists.select("year", rendered.alias("movies"))


def clean_titles(spark: SparkSession, store: str) -> DataFrame:
    """file, line_no, raw_title, title: the title field of every catalog
    export line with at least two fields, before and after cleaning (trim,
    then one outer quote removed at each end)."""
    fields = exports.split_fields(tables.catalog_lines(spark, store))
    raw = F.get(F.col("fields"), 1)
    return fields.where(raw.isNotNull()).select(
        "file", "line_no", raw.alias("raw_title"), strip_outer_quotes(field("fields", 1)).alias("title")
    )


def cast_numeric_fields(spark: SparkSession, store: str) -> DataFrame:
    """file, line_no, user_id, movie_id, rating, ts, year: the numeric fields
    of every rating export line, typed, null where a field does not parse."""
    fields = exports.split_fields(tables.rating_lines(spark, store))
    f = F.col("fields")
    typed = fields.select(
        "file",
        "line_no",
        parse_long(field(f, 0)).alias("user_id"),
        parse_long(field(f, 1)).alias("movie_id"),
        parse_double(field(f, 2)).alias("rating"),
        parse_long(field(f, 3)).alias("ts"),
    )
    return typed.withColumn("year", utc_year("ts"))


def stage_tables(spark: SparkSession, store: str) -> DataFrame:
    """The rating stats saved as a Parquet table under the shared folder and
    read back: movie_id, year, rating_sum, num."""
    path = f"{workspace.new_run_folder(spark, 'stage_tables')}/rating_stats"
    core.load_stats(spark, store).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _report_lines(spark: SparkSession, store: str, fmt: str, ties: str) -> DataFrame:
    output = workspace.new_run_folder(spark, f"sink_{fmt}")
    catalog = tables.catalog(spark, store)
    stats = core.load_stats(spark, store)
    ranking = reports.genre_ranking(catalog, stats)
    top = reports.top_movies_per_year(catalog, stats, core.load_tag_counts(spark, store), ties=ties)
    sinks.write_genre_report(ranking, f"{output}/query1", fmt)
    sinks.write_year_report(top, f"{output}/query2", fmt)
    return sinks.read_report(spark, f"{output}/query1", "query1").unionByName(
        sinks.read_report(spark, f"{output}/query2", "query2")
    )


def sink_json(spark: SparkSession, store: str) -> DataFrame:
    """report, line_no, value: both reports over the store's tables written
    as JSON Lines files (ties kept) and read back."""
    return _report_lines(spark, store, sinks.JSON, KEEP)


def sink_text_delimited(spark: SparkSession, store: str) -> DataFrame:
    """report, line_no, value: both reports written as tab-separated lines,
    lists cut at N."""
    return _report_lines(spark, store, sinks.DELIMITED, CUT)


def sink_text_tuples(spark: SparkSession, store: str) -> DataFrame:
    """report, line_no, value: both reports written as tuple text, lists cut at N."""
    return _report_lines(spark, store, sinks.TUPLES, CUT)


__all__ = [
    "activity_counts",
    "avg_rating",
    "broadcast_lookup",
    "cast_numeric_fields",
    "clean_titles",
    "collect_by_year",
    "drop_malformed_rows",
    "filter_listed_genres",
    "format_movie_lists",
    "genre_counts",
    "join_genres",
    "join_titles",
    "project_columns",
    "semi_join_qualified",
    "sink_json",
    "sink_text_delimited",
    "sink_text_tuples",
    "sort_genres",
    "sort_years",
    "stage_tables",
    "top_n_exact",
    "top_n_with_ties",
    "union_counts",
]
