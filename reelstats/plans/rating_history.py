"""Each rating beside the ratings before it, and exact quartiles per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions.time import SECONDS_PER_DAY
from reelstats.operators.events import counted_ratings, not_nan
from reelstats.sources import tables


# Keys with more ratings than this are cut into days.
LARGE_KEY = 100_000


def with_earlier_ratings(rows: DataFrame, key: str, name: str, ratings: DataFrame) -> DataFrame:
    """Add ``<name>_ratings_before`` and ``<name>_avg_before``: how many rows of
    the same ``key`` have a smaller ts, and the mean of their ratings. ``rows`` are
    the ``ratings``, maybe with more columns. Rows without a key are left out.

    A running sum over the key's rows gives both. Keys with more than LARGE_KEY
    ratings are summed day by day instead, and a small table of their daily totals
    gives each day what came before it, so no task holds all ratings of a popular
    movie.
    """
    # At most one key for every LARGE_KEY rows.
    large = F.broadcast(
        ratings.groupBy(key).agg(F.count("*").alias("_size")).where(F.col("_size") > LARGE_KEY).select(key, F.lit(True).alias("_large"))
    )
    day = F.floor(F.col("ts") / SECONDS_PER_DAY)
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        ratings.join(large, key).groupBy(key, day.alias("_day")).agg(F.count("*").alias("_n"), F.sum("rating").alias("_sum"))
        .select(key, "_day", F.sum("_n").over(earlier_days).alias("_n"), F.sum("_sum").over(earlier_days).alias("_sum"))
    )
    # Up to one second earlier: equal times are not before each other.
    earlier = Window.partitionBy(key, "_day").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    count = F.coalesce("_n", F.lit(0)) + F.col("_n_here")
    total = F.coalesce("_sum", F.lit(0.0)) + F.coalesce("_sum_here", F.lit(0.0))
    return (
        rows.where(F.col(key).isNotNull())
        .join(large, key, "left")
        .withColumn("_day", F.when(F.col("_large"), day))
        .withColumn("_n_here", F.count("*").over(earlier))
        .withColumn("_sum_here", F.sum("rating").over(earlier))
        .join(days, [key, "_day"], "left")
        .select(*rows.columns, count.alias(f"{name}_ratings_before"), F.when(count > 0, total / count).alias(f"{name}_avg_before"))
    )


def rating_vs_earlier_ratings(spark: SparkSession, store: str) -> DataFrame:
    """user_id, movie_id, rating, ts of every counted finite rating, with the number
    and mean of the ratings that its movie had received and its user had given
    before: movie_ratings_before, movie_avg_before, user_ratings_before,
    user_avg_before."""
    finite = not_nan("rating") & (F.abs("rating") < float("inf"))
    ratings = counted_ratings(tables.ratings(spark, store), "user_id").where(finite).drop("year")
    with_movies = with_earlier_ratings(ratings, "movie_id", "movie", ratings)
    return with_earlier_ratings(with_movies, "user_id", "user", ratings)


def movie_rating_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, ratings, q1_rating, median_rating, q3_rating: for each quarter, the
    smallest rating that is at least as high as that share of the movie's ratings.

    Ratings are counted per movie and value first, so a movie's rows are never
    sorted: what is left of it has one row per distinct value.
    """
    counted = counted_ratings(tables.ratings(spark, store)).where(not_nan("rating"))
    values = counted.groupBy("movie_id", "rating").agg(F.count("*").alias("_n"))
    movie = Window.partitionBy("movie_id")
    ranked = values.select(
        "movie_id",
        "rating",
        F.sum("_n").over(movie).alias("ratings"),
        F.sum("_n").over(movie.orderBy("rating")).alias("_up_to"),
    )

    def quarter(number: int, name: str) -> F.Column:
        reached = F.col("_up_to") * 4 >= F.col("ratings") * number
        return F.min(F.when(reached, F.col("rating"))).alias(name)

    return ranked.groupBy("movie_id", "ratings").agg(
        quarter(1, "q1_rating"), quarter(2, "median_rating"), quarter(3, "q3_rating")
    )
