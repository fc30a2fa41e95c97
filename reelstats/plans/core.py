"""Jobs over a store: the two reports and the relations they are built from.

Each job takes a session and the folder holding the tables (see
``reelstats.sources.tables``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.aggregates import (
    activity,
    average_ratings,
    qualified_movies as keep_qualified,
    rating_stats as stats_of,
    tag_counts,
)
from reelstats.operators.catalog import movie_genres
from reelstats.operators.events import counted_ratings, counted_tags
from reelstats.operators.ranking import CUT, KEEP, rank_by_counting
from reelstats.plans import reports
from reelstats.sources import tables


def load_stats(spark: SparkSession, store: str) -> DataFrame:
    return stats_of(counted_ratings(tables.ratings(spark, store)))


def load_movie_totals(spark: SparkSession, store: str) -> DataFrame:
    """Rating sum and count per movie over all years: movie_id, rating_sum, num.

    Jobs that need only all-time averages aggregate straight to the movie,
    one shuffle instead of two; the averaging step accepts totals per movie
    or per movie and year alike.
    """
    counted = counted_ratings(tables.ratings(spark, store))
    return counted.groupBy("movie_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("*").alias("num")
    )


def load_tag_counts(spark: SparkSession, store: str) -> DataFrame:
    return tag_counts(counted_tags(tables.tags(spark, store)))


def rating_stats(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, year, rating_sum, num over counted ratings."""
    return load_stats(spark, store)


def movie_avg_rating(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, ratings, avg_rating over all years together."""
    counted = counted_ratings(tables.ratings(spark, store))
    return counted.groupBy("movie_id").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")
    )


def qualified_movies(
    spark: SparkSession, store: str, threshold: float = reports.DEFAULT_THRESHOLD
) -> DataFrame:
    """movie_id, avg_rating of movies averaging at least ``threshold``."""
    return keep_qualified(average_ratings(load_movie_totals(spark, store)), threshold).select(
        "movie_id", "avg_rating"
    )


def movie_genre_pairs(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, genre: one row per genre token of each listed catalog row."""
    return movie_genres(tables.catalog(spark, store))


def tag_counts_by_year(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, year, num: counted tag events, repeats included."""
    return load_tag_counts(spark, store)


def activity_by_year(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, year, ratings, tags, tot."""
    return activity(load_stats(spark, store), load_tag_counts(spark, store))


def activity_rank_in_year(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, year, tot, rank: every movie ranked within its year.

    Ranks come from per-(year, tot) tallies, so a year's movies are never
    sorted in one task.
    """
    act = activity_by_year(spark, store).select("movie_id", "year", "tot")
    return rank_by_counting(act, ["year"], "tot").select("movie_id", "year", "tot", "rank")


def genre_ranking(
    spark: SparkSession, store: str, threshold: float = reports.DEFAULT_THRESHOLD
) -> DataFrame:
    """genre, num: the genre ranking at ``threshold``."""
    return reports.genre_ranking(
        tables.catalog(spark, store), load_movie_totals(spark, store), threshold
    )


def top_movies_per_year(
    spark: SparkSession, store: str, n: int = reports.DEFAULT_N, ties: str = KEEP
) -> DataFrame:
    """year, movies: each year's top ``n`` movies with ties kept."""
    return reports.top_movies_per_year(
        tables.catalog(spark, store),
        load_stats(spark, store),
        load_tag_counts(spark, store),
        n,
        ties,
    )


def top_movies_per_year_cut(
    spark: SparkSession, store: str, n: int = reports.DEFAULT_N
) -> DataFrame:
    """year, movies: at most ``n`` movies a year, ties cut by lower movie id."""
    return top_movies_per_year(spark, store, n, CUT)


def top_movies_ranked_rows(
    spark: SparkSession, store: str, n: int = reports.DEFAULT_N
) -> DataFrame:
    """year, pos, title, tot: the yearly top list with ties, one row per entry."""
    top = reports.top_activity(
        load_stats(spark, store), load_tag_counts(spark, store), n, KEEP
    )
    return reports.ranked_entries(reports.titled_entries(top, tables.catalog(spark, store)))


# Half-star thresholds swept by ``threshold_sweep_genre_ranking``.
SWEEP_THRESHOLDS = [x / 2 for x in range(1, 11)]


def threshold_sweep_genre_ranking(spark: SparkSession, store: str) -> DataFrame:
    """threshold, genre, num: the genre ranking at every half-star threshold.

    Each movie's average is computed once. A movie passes the thresholds
    j/2 for j = 1 .. floor(2 * avg) (doubling is exact in binary), so each
    movie expands to the thresholds it passes without any join against a
    threshold table; the genre tokens are then counted per threshold.
    """
    averages = average_ratings(load_movie_totals(spark, store)).where(~F.isnan("avg_rating"))
    steps = F.least(F.floor(F.col("avg_rating") * 2), F.lit(len(SWEEP_THRESHOLDS))).cast("int")
    passed = (
        averages.where(steps >= 1)
        .select("movie_id", F.explode(F.sequence(F.lit(1), steps)).alias("_step"))
        .select("movie_id", (F.col("_step") / 2).alias("threshold"))
    )
    genres = movie_genres(tables.catalog(spark, store))
    return (
        genres.join(passed, "movie_id")
        .groupBy("threshold", "genre")
        .agg(F.count("*").alias("num"))
    )


def genre_ranking_by_year(
    spark: SparkSession, store: str, threshold: float = reports.DEFAULT_THRESHOLD
) -> DataFrame:
    """year, genre, num: genre tokens of movies whose average within a year
    reaches ``threshold``."""
    stats = load_stats(spark, store)
    avg = F.col("rating_sum") / F.col("num")
    qualified = stats.where((avg >= F.lit(float(threshold))) & ~F.isnan(avg)).select(
        "movie_id", "year"
    )
    genres = movie_genres(tables.catalog(spark, store))
    return (
        qualified.join(genres, "movie_id")
        .groupBy("year", "genre")
        .agg(F.count("*").alias("num"))
    )
