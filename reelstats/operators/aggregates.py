"""The shared aggregates both reports start from.

Every aggregate groups on the movie (and year), so Spark plans a partial
aggregate before the shuffle: a hot movie is combined inside each task and
crosses the network as one row per task, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_stats(counted: DataFrame) -> DataFrame:
    """Sum and count of counted ratings per movie and year.

    Columns: movie_id, year, rating_sum (NaN if any rating is NaN), num.
    """
    return counted.groupBy("movie_id", "year").agg(
        F.sum("rating").alias("rating_sum"), F.count("*").alias("num")
    )


def average_ratings(stats: DataFrame) -> DataFrame:
    """All-time average per movie from rating totals (per movie and year, or
    already per movie): the total sum over the total count, not a mean of
    yearly means.

    Columns: movie_id, ratings, avg_rating.
    """
    return stats.groupBy("movie_id").agg(
        F.sum("num").alias("ratings"),
        (F.sum("rating_sum") / F.sum("num")).alias("avg_rating"),
    )


def qualified_movies(averages: DataFrame, threshold: float) -> DataFrame:
    """Movies whose average is at least ``threshold`` (inclusive) and not NaN.

    Spark SQL treats NaN as larger than any number, so the NaN test is
    explicit.
    """
    avg = F.col("avg_rating")
    return averages.where((avg >= F.lit(float(threshold))) & ~F.isnan(avg))


def tag_counts(counted_tags: DataFrame) -> DataFrame:
    """Counted tag events per movie and year, repeats included: movie_id,
    year, num."""
    return counted_tags.groupBy("movie_id", "year").agg(F.count("*").alias("num"))


def activity(stats: DataFrame, tags_by_year: DataFrame) -> DataFrame:
    """Ratings plus tags per movie and year, each event weighing one.

    A union of the two per-key counts (all rows kept), then one more
    aggregate on the same keys. Keys seen on one side only are kept.
    Columns: movie_id, year, ratings, tags, tot.
    """
    both = stats.select(
        "movie_id", "year", F.col("num").alias("ratings"), F.lit(0).cast("bigint").alias("tags")
    ).unionByName(
        tags_by_year.select(
            "movie_id", "year", F.lit(0).cast("bigint").alias("ratings"), F.col("num").alias("tags")
        )
    )
    return (
        both.groupBy("movie_id", "year")
        .agg(F.sum("ratings").alias("ratings"), F.sum("tags").alias("tags"))
        .withColumn("tot", F.col("ratings") + F.col("tags"))
    )
