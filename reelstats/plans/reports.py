"""The two headline reports, as DataFrame functions.

* Genre ranking: for each genre, how many catalog movies have an all-time
  average rating of at least a threshold, largest count first.
* Top movies per year: for each calendar year, the movies with the most
  ratings plus tags that year.

Both start from the per-movie, per-year rating stats, so a caller that
needs both computes (and may persist) the stats once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.operators.aggregates import activity, average_ratings, qualified_movies
from reelstats.operators.catalog import movie_genres, titled_movies
from reelstats.operators.joins import semi_join
from reelstats.operators.ranking import CUT, KEEP, top_n

DEFAULT_THRESHOLD = 3.5
DEFAULT_N = 10


def qualified_genre_rows(catalog: DataFrame, stats: DataFrame, threshold: float) -> DataFrame:
    """(movie_id, genre) tokens of every catalog row of a qualifying movie.

    The average is computed per movie first, so only one row per movie meets
    the catalog.
    """
    qualified = qualified_movies(average_ratings(stats), threshold)
    return movie_genres(semi_join(catalog, qualified))


def genre_ranking(
    catalog: DataFrame, stats: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Genre, num: qualifying-movie tokens per genre, ordered by num
    descending then genre ascending."""
    return rank_genres(qualified_genre_rows(catalog, stats, threshold))


def rank_genres(genre_rows: DataFrame) -> DataFrame:
    return (
        genre_rows.groupBy("genre")
        .agg(F.count("*").alias("num"))
        .orderBy(F.desc("num"), F.asc("genre"))
    )


def top_n_rows(act: DataFrame, n: int = DEFAULT_N, ties: str = CUT) -> DataFrame:
    """The top ``n`` (movie_id, year, tot) rows of each year of an activity
    table; with ``ties="cut"`` equal counts go to the lower movie id."""
    return top_n(
        act, n, ["year"], [F.desc("tot")], ties=ties, tie_breakers=[F.asc("movie_id")]
    ).drop("rank")


def top_activity(
    stats: DataFrame, tags_by_year: DataFrame, n: int = DEFAULT_N, ties: str = KEEP
) -> DataFrame:
    """The top ``n`` (movie_id, year, tot) rows of each year, cut before any
    title lookup so that an id missing from the catalog keeps its place."""
    act = activity(stats, tags_by_year).select("movie_id", "year", "tot")
    return top_n_rows(act, n, ties)


def titled_entries(top: DataFrame, catalog: DataFrame) -> DataFrame:
    """(year, movie_id, title, tot): one entry per catalog row of a top movie."""
    return top.join(titled_movies(catalog), "movie_id", "inner").select(
        "year", "movie_id", "title", "tot"
    )


def nest_by_year(entries: DataFrame) -> DataFrame:
    """year, movies: each year's (tot, title) entries ordered by tot, then
    title (binary), both descending; years ascending."""
    return (
        entries.groupBy("year")
        .agg(
            F.sort_array(F.collect_list(F.struct("tot", "title")), asc=False).alias("movies")
        )
        .orderBy("year")
    )


def top_movies_per_year(
    catalog: DataFrame,
    stats: DataFrame,
    tags_by_year: DataFrame,
    n: int = DEFAULT_N,
    ties: str = KEEP,
) -> DataFrame:
    """year, movies ARRAY<STRUCT<tot, title>>.

    ``ties="keep"`` keeps every movie ranked at most ``n`` (ties at the cut
    all stay); ``ties="cut"`` keeps exactly ``n`` per year, equal counts going
    to the lower movie id. Years whose entries all lack a title are absent.
    """
    top = top_activity(stats, tags_by_year, n, ties)
    return nest_by_year(titled_entries(top, catalog))


def ranked_entries(entries: DataFrame) -> DataFrame:
    """year, pos, title, tot: entries flattened with their 1-based position
    (tot descending, then title descending)."""
    w = Window.partitionBy("year").orderBy(F.desc("tot"), F.desc("title"))
    return entries.select(
        "year", F.row_number().over(w).alias("pos"), "title", "tot"
    )


__all__ = [
    "CUT",
    "DEFAULT_N",
    "DEFAULT_THRESHOLD",
    "KEEP",
    "genre_ranking",
    "nest_by_year",
    "qualified_genre_rows",
    "rank_genres",
    "ranked_entries",
    "titled_entries",
    "top_activity",
    "top_n_rows",
    "top_movies_per_year",
]
