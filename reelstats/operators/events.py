"""Which stored events count, and each user's current rating.

A rating *counts* when its movie, rating and time are present and the time
lies in UTC years 1 to 9999; rating values are not range checked and NaN
counts. A tag counts when its movie and time are present and the time is in
range. Repeated rows all count. These filters are plain predicates, so they
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.time import in_calendar_range, utc_year

# Rating values on the half-star grid, 0.5 to 5.0.
HALF_STARS = [x / 2 for x in range(1, 11)]

# Rows that one task groups at a time.
PART_ROWS = 500_000


def dealt(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``rows`` of ``table`` dealt by ``keys`` into parts of about PART_ROWS rows.

    For grouping by keys that hardly repeat: combining rows before the shuffle
    then saves nothing and fills a task's memory with all that it reads. Parts
    stay as small on a large table. Counting a stored table reads no rows.
    """
    parts = 1 + table.count() // PART_ROWS
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def counted_ratings(ratings: DataFrame, *extra: str) -> DataFrame:
    """Counted rating rows with their UTC ``year``.

    Keeps ``movie_id``, ``rating``, ``ts``, ``year`` and any ``extra`` columns.
    """
    return ratings.where(
        F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & in_calendar_range("ts")
    ).select(*extra, "movie_id", "rating", "ts", utc_year("ts").alias("year"))


def counted_tags(tags: DataFrame, *extra: str) -> DataFrame:
    """Counted tag rows with their UTC ``year``."""
    return tags.where(F.col("movie_id").isNotNull() & in_calendar_range("ts")).select(
        *extra, "movie_id", "ts", utc_year("ts").alias("year")
    )


def not_nan(col: str) -> F.Column:
    return ~F.isnan(F.col(col))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie.

    Among rows with user, movie, rating and time present and the time in
    range, a (user_id, movie_id) pair keeps the row with the greatest ts; on
    equal ts the greatest rating, NaN above all (Spark orders NaN last).
    Exact repeats collapse.
    """
    usable = ratings.where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & in_calendar_range("ts")
    ).select("user_id", "movie_id", "rating", "ts")
    latest = (
        dealt(usable, ratings, "user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("ts", "rating")).alias("_latest"))
    )
    return latest.select(
        "user_id", "movie_id", F.col("_latest.rating").alias("rating"),
        F.col("_latest.ts").alias("ts"),
    )
