"""Weeks in which several users suddenly rate a movie unlike before, as organised
campaigns do, and the genre ranking without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions.time import utc_day
from reelstats.operators.events import counted_ratings
from reelstats.plans import reports
from reelstats.sources import tables, workspace

# Means are sums of doubles, so a jump this much too small still counts.
ROUNDING = 1e-6


def _by_week(ratings: DataFrame) -> DataFrame:
    """Counted ratings with the Monday of their week (UTC) and whether they are
    finite."""
    finite = ~F.isnan("rating") & (F.abs("rating") != float("inf"))
    return counted_ratings(ratings, "user_id").select(
        "movie_id", "user_id", "rating", F.trunc(utc_day("ts"), "week").alias("week_start"), finite.alias("finite")
    )


def campaign_weeks(ratings: DataFrame, min_users: int = 5, jump: float = 1.0) -> DataFrame:
    """movie_id, week_start, users, ratings, avg_rating, avg_before of the weeks in
    which at least ``min_users`` users rated a movie and their mean lies at least
    ``jump`` from the mean of all its earlier weeks.

    Ratings are added up per user first. Only a row per movie and week is ordered
    in time, so a popular movie is no heavier there than any other.
    """
    by_user = _by_week(ratings).where("finite").groupBy("movie_id", "week_start", "user_id").agg(
        F.sum("rating").alias("_sum"), F.count("*").alias("_n")
    )
    weeks = by_user.groupBy("movie_id", "week_start").agg(
        F.count("user_id").alias("users"), F.sum("_n").alias("ratings"), F.sum("_sum").alias("_sum")
    )
    earlier = Window.partitionBy("movie_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        weeks.withColumn("avg_rating", F.col("_sum") / F.col("ratings"))
        .withColumn("avg_before", F.sum("_sum").over(earlier) / F.sum("ratings").over(earlier))
        .where((F.col("users") >= min_users) & (F.abs(F.col("avg_rating") - F.col("avg_before")) >= jump - ROUNDING))
        .drop("_sum")
    )


def genre_ranking_without(catalog: DataFrame, ratings: DataFrame, weeks: DataFrame) -> DataFrame:
    """The genre ranking without the finite ratings of ``weeks`` (movie_id,
    week_start)."""
    totals = _by_week(ratings).groupBy("movie_id", "week_start", "finite").agg(
        F.sum("rating").alias("rating_sum"), F.count("*").alias("num")
    )
    left_out = weeks.select("movie_id", "week_start", F.lit(True).alias("finite"))
    return reports.genre_ranking(catalog, totals.join(left_out, left_out.columns, "left_anti"))


def write_campaigns(catalog: DataFrame, ratings: DataFrame, root: str) -> DataFrame:
    """Write the campaign weeks to ``root/weeks`` and the genre ranking without
    them to ``root/genre_ranking``; returns the weeks."""
    spark = ratings.sparkSession
    campaign_weeks(ratings).write.parquet(f"{root}/weeks")
    weeks = spark.read.parquet(f"{root}/weeks")
    genre_ranking_without(catalog, ratings, weeks).write.parquet(f"{root}/genre_ranking")
    return weeks


def rating_campaign_weeks(spark: SparkSession, store: str) -> DataFrame:
    """A store's campaign weeks, written beside the ranking without them in a fresh
    folder under the shared folder."""
    root = workspace.new_run_folder(spark, "rating_campaigns")
    return write_campaigns(tables.catalog(spark, store), tables.ratings(spark, store), root)
