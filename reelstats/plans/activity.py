"""Activity over time: per day, month and year, per movie and per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions.time import in_calendar_range, utc_day, utc_month
from reelstats.operators.aggregates import activity, rating_stats, tag_counts
from reelstats.operators.events import HALF_STARS, counted_ratings, counted_tags, dealt
from reelstats.operators.ranking import top_n
from reelstats.sources import tables


def _events(spark: SparkSession, store: str, *extra: str) -> DataFrame:
    """Counted ratings and tags together, with ``is_rating``."""
    r = counted_ratings(tables.ratings(spark, store), *extra).select(
        *extra, "movie_id", "ts", "year", F.lit(True).alias("is_rating")
    )
    t = counted_tags(tables.tags(spark, store), *extra).select(
        *extra, "movie_id", "ts", "year", F.lit(False).alias("is_rating")
    )
    return r.unionByName(t)


def movie_first_last_activity(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, first_ts, last_ts, ratings, tags over counted events."""
    return _events(spark, store).groupBy("movie_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if("is_rating").alias("ratings"),
        F.count_if(~F.col("is_rating")).alias("tags"),
    )


def daily_activity(spark: SparkSession, store: str) -> DataFrame:
    """day, ratings, tags, users (distinct active users) per UTC day."""
    return (
        _events(spark, store, "user_id")
        .withColumn("day", utc_day("ts"))
        .groupBy("day")
        .agg(
            F.count_if("is_rating").alias("ratings"),
            F.count_if(~F.col("is_rating")).alias("tags"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def monthly_active_users(spark: SparkSession, store: str) -> DataFrame:
    """month, users, new_users: distinct active users per UTC month and how
    many of them had their first counted event that month."""
    events = _events(spark, store, "user_id").select("user_id", "ts")
    active = events.select("user_id", utc_month("ts").alias("month")).distinct()
    first = events.groupBy("user_id").agg(F.min("ts").alias("_first")).select(
        utc_month("_first").alias("month")
    )
    new = first.groupBy("month").agg(F.count("*").alias("new_users"))
    users = active.groupBy("month").agg(F.count("*").alias("users"))
    return users.join(new, "month", "left").select(
        "month", "users", F.coalesce("new_users", F.lit(0)).alias("new_users")
    )


def cumulative_movie_activity(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, year, tot, running_tot: yearly activity and its running sum.

    The window runs over one movie's years, at most one row per calendar
    year, so its size does not grow with the event count.
    """
    stats = rating_stats(counted_ratings(tables.ratings(spark, store)))
    tags = tag_counts(counted_tags(tables.tags(spark, store)))
    act = activity(stats, tags).select("movie_id", "year", "tot")
    w = Window.partitionBy("movie_id").orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return act.withColumn("running_tot", F.sum("tot").over(w))


def movie_rating_trend(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, year, ratings, avg_rating, prev_year, change per rated year."""
    counted = counted_ratings(tables.ratings(spark, store)).where(~F.isnan("rating"))
    yearly = counted.groupBy("movie_id", "year").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")
    )
    w = Window.partitionBy("movie_id").orderBy("year")
    return (
        yearly.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("change", F.col("avg_rating") - F.lag("avg_rating").over(w))
    )


def yearly_rating_summary(spark: SparkSession, store: str) -> DataFrame:
    """year, ratings, users, movies, avg_rating (NaN ratings not averaged)."""
    counted = counted_ratings(tables.ratings(spark, store), "user_id")
    return counted.groupBy("year").agg(
        F.count("*").alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg(F.when(~F.isnan("rating"), F.col("rating"))).alias("avg_rating"),
    )


def movie_rating_histogram(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, rating, num for ratings exactly on the half-star grid."""
    counted = counted_ratings(tables.ratings(spark, store))
    return (
        counted.where(F.col("rating").isin(HALF_STARS))
        .groupBy("movie_id", "rating")
        .agg(F.count("*").alias("num"))
    )


def top_rated_movies(
    spark: SparkSession, store: str, min_ratings: int = 50, k: int = 20
) -> DataFrame:
    """rank, movie_id, ratings, avg_rating: the ``k`` best averages among
    movies with at least ``min_ratings`` counted ratings.

    The ordering is a global top-k: each task keeps its best ``k`` rows and
    only those meet in the final step.
    """
    counted = counted_ratings(tables.ratings(spark, store)).where(~F.isnan("rating"))
    per_movie = counted.groupBy("movie_id").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")
    )
    best = (
        per_movie.where(F.col("ratings") >= min_ratings)
        .orderBy(F.desc("avg_rating"), F.asc("movie_id"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("avg_rating"), F.asc("movie_id"))
    return best.select(
        F.row_number().over(w).alias("rank"), "movie_id", "ratings", "avg_rating"
    )


def user_activity_summary(spark: SparkSession, store: str) -> DataFrame:
    """user_id, ratings, tags, avg_rating, first_ts, last_ts over all rows."""
    valid_ts = F.when(in_calendar_range("ts"), F.col("ts"))
    r = tables.ratings(spark, store).groupBy("user_id").agg(
        F.count("*").alias("ratings"),
        F.avg(F.when(~F.isnan("rating"), F.col("rating"))).alias("avg_rating"),
        F.min(valid_ts).alias("_r_first"),
        F.max(valid_ts).alias("_r_last"),
    )
    t = tables.tags(spark, store).groupBy("user_id").agg(
        F.count("*").alias("tags"),
        F.min(valid_ts).alias("_t_first"),
        F.max(valid_ts).alias("_t_last"),
    )
    return r.join(t, "user_id", "full").select(
        "user_id",
        F.coalesce("ratings", F.lit(0)).alias("ratings"),
        F.coalesce("tags", F.lit(0)).alias("tags"),
        "avg_rating",
        F.least("_r_first", "_t_first").alias("first_ts"),
        F.greatest("_r_last", "_t_last").alias("last_ts"),
    )


def user_retention_cohorts(spark: SparkSession, store: str) -> DataFrame:
    """cohort, years_after, users: users by first rating year, and how many
    of them rate again each later year."""
    counted = counted_ratings(tables.ratings(spark, store), "user_id")
    user_years = counted.select("user_id", "year").distinct()
    cohorts = user_years.groupBy("user_id").agg(F.min("year").alias("cohort"))
    return (
        user_years.join(cohorts, "user_id")
        .select("cohort", (F.col("year") - F.col("cohort")).alias("years_after"))
        .groupBy("cohort", "years_after")
        .agg(F.count("*").alias("users"))
    )


def rerating_changes(spark: SparkSession, store: str) -> DataFrame:
    """user_id, movie_id, ratings, first_rating, last_rating for pairs rated
    at two or more different times."""
    counted = counted_ratings(tables.ratings(spark, store), "user_id")
    return (
        counted.groupBy("user_id", "movie_id")
        .agg(
            F.count("*").alias("ratings"),
            F.min(F.struct("ts", "rating")).alias("_first"),
            F.max(F.struct("ts", "rating")).alias("_last"),
        )
        .where(F.col("_first.ts") != F.col("_last.ts"))
        .select(
            "user_id",
            "movie_id",
            "ratings",
            F.col("_first.rating").alias("first_rating"),
            F.col("_last.rating").alias("last_rating"),
        )
    )


# Width of the time blocks sessions are computed in, in seconds.
SESSION_BLOCK_SECONDS = 3600


def sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each user's events into sessions separated by more than
    ``gap_seconds`` of silence.

    ``events`` holds user_id and ts. Events are shuffled once, by user and
    one-hour block, so a user with a large share of all events is spread
    over its many hours; counting repeats per second, the gaps inside a
    block and the per-block summary then run on that partitioning without
    another shuffle. A window over the block summaries of each user (one
    row per active hour) decides whether a block's first event starts a
    session and carries the latest session start of earlier blocks; the
    summaries are joined back and each session is aggregated. No task ever
    holds a whole user.

    Returns user_id, session_start, session_end, events.
    """
    gap = F.lit(gap_seconds)
    blocked = events.select(
        "user_id", "ts", F.floor(F.col("ts") / SESSION_BLOCK_SECONDS).alias("_block")
    )
    blocked = dealt(blocked, events, "user_id", "_block")
    per_second = blocked.groupBy("user_id", "_block", "ts").agg(F.count("*").alias("_n"))

    in_block = Window.partitionBy("user_id", "_block").orderBy("ts")
    prev = F.lag("ts").over(in_block)
    marked = per_second.withColumn(
        "_inner_start", F.when(prev.isNotNull() & (F.col("ts") - prev > gap), F.col("ts"))
    )
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_last_inner_start", F.max("_inner_start").over(upto))

    blocks = marked.groupBy("user_id", "_block").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.max("_inner_start").alias("_block_inner_start"),
    )
    across = Window.partitionBy("user_id").orderBy("_block")
    prev_last = F.lag("_last").over(across)
    blocks = blocks.withColumn(
        "_first_start",
        F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), F.col("_first")),
    )
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "_carry", F.max(F.coalesce("_block_inner_start", "_first_start")).over(before)
    )

    labelled = marked.join(
        blocks.select("user_id", "_block", "_first_start", "_carry"), ["user_id", "_block"]
    )
    session_start = F.coalesce("_last_inner_start", "_first_start", "_carry")
    return labelled.groupBy("user_id", session_start.alias("session_start")).agg(
        F.max("ts").alias("session_end"), F.sum("_n").alias("events")
    )


def user_rating_sessions(
    spark: SparkSession, store: str, gap_seconds: int = 1800
) -> DataFrame:
    """user_id, session_start, session_end, ratings: rating sessions split at
    gaps of more than ``gap_seconds``."""
    counted = counted_ratings(tables.ratings(spark, store), "user_id")
    return sessions(counted.select("user_id", "ts"), gap_seconds).withColumnRenamed(
        "events", "ratings"
    )


def sliding_trending_movies(
    spark: SparkSession, store: str, days: int = 7, k: int = 5
) -> DataFrame:
    """window_start, movie_id, ratings, rank: for every ``days``-day window
    sliding by a day, the ``k`` most rated movies, ties kept.

    Ratings are counted per movie and day first; each daily count then
    feeds the ``days`` windows that contain its day. A movie's daily counts,
    one row per day at most, go to one task, so the copies for the windows
    are summed and ranked there and only the best are sent on.
    """
    ratings = tables.ratings(spark, store)
    counted = counted_ratings(ratings).select("movie_id", utc_day("ts").alias("day"))
    daily = dealt(counted, ratings, "movie_id", "day").groupBy("movie_id", "day").agg(
        F.count("*").alias("_n")
    )
    spread = dealt(daily, ratings, "movie_id").select(
        "movie_id",
        "_n",
        F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))).alias("window_start"),
    )
    windows = spread.groupBy("window_start", "movie_id").agg(F.sum("_n").alias("ratings"))
    return top_n(windows, k, ["window_start"], [F.desc("ratings")]).select(
        "window_start", "movie_id", "ratings", "rank"
    )

