"""Approximate statistics and sampling.

Sketches are Spark's built-in aggregate functions: each task builds a small
sketch per group, the sketches are merged after the shuffle, and memory per
group stays bounded however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.events import counted_ratings, counted_tags
from reelstats.sources import tables

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% relative
# standard error, and small counts are kept exactly.
HLL_LG_K = 14

# Accuracy of the quantile summary: the rank error is at most 1/accuracy of
# the group's size.
MEDIAN_ACCURACY = 10_000


def approx_distinct_raters(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, raters: an HLL estimate of the distinct users per movie."""
    ratings = tables.ratings(spark, store).where(F.col("movie_id").isNotNull())
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("raters")
    )


def approx_median_rating(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, ratings, median_rating: one of the movie's ratings whose
    rank is within 1/10,000 of the middle."""
    counted = counted_ratings(tables.ratings(spark, store)).where(~F.isnan("rating"))
    return counted.groupBy("movie_id").agg(
        F.count("*").alias("ratings"),
        F.percentile_approx("rating", 0.5, MEDIAN_ACCURACY).alias("median_rating"),
    )


def heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """year, movie_id, events for movies holding at least ``share`` of a
    year's events.

    Counts per (year, movie) are exact: the partial aggregate keeps one
    counter per movie and year in each task, which is as small as a sketch
    over this key space and has no error. The per-year totals are a tiny
    aggregate joined back.
    """
    per_movie = events.groupBy("year", "movie_id").agg(F.count("*").alias("events"))
    per_year = per_movie.groupBy("year").agg(F.sum("events").alias("_total"))
    return (
        per_movie.join(per_year, "year")
        .where(F.col("events") >= F.col("_total") * F.lit(share))
        .select("year", "movie_id", "events")
    )


def approx_heavy_hitter_movies(spark: SparkSession, store: str) -> DataFrame:
    """year, movie_id, events for movies with 1% or more of a year's
    ratings plus tags."""
    r = counted_ratings(tables.ratings(spark, store)).select("year", "movie_id")
    t = counted_tags(tables.tags(spark, store)).select("year", "movie_id")
    return heavy_hitters(r.unionByName(t))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def stratified_rating_sample(
    spark: SparkSession, store: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """user_id, movie_id, rating, ts: each counted rating kept independently
    with probability ``fraction``.

    A hash of the seed, the row's file and its place there decides, so the sample
    needs no shuffle, treats exact repeats as rows of their own, and is the same
    however the files are split among tasks.
    """
    place = ["_metadata.file_name", "_metadata.row_index"]
    steps = 1_000_000_007
    drawn = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(steps)) < int(fraction * steps)
    return counted_ratings(tables.ratings(spark, store).where(drawn), "user_id").select("user_id", "movie_id", "rating", "ts")
