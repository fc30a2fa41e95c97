"""Tag statistics over normalised tag text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions.tags import with_normalized_tag
from reelstats.functions.time import in_calendar_range, utc_year
from reelstats.operators.catalog import movie_genres
from reelstats.operators.pairs import co_occurring_pairs
from reelstats.operators.ranking import top_n
from reelstats.sources import tables


def normalized_tags(spark: SparkSession, store: str) -> DataFrame:
    """Tag rows with ``tag`` normalised; rows whose tag is null or empty
    after normalisation are left out."""
    return with_normalized_tag(tables.tags(spark, store)).where(F.col("tag").isNotNull())


def tag_normalized_counts(spark: SparkSession, store: str) -> DataFrame:
    """tag, uses, movies, users per normalised tag."""
    return normalized_tags(spark, store).groupBy("tag").agg(
        F.count("*").alias("uses"),
        F.count_distinct("movie_id").alias("movies"),
        F.count_distinct("user_id").alias("users"),
    )


def top_tags_per_movie(spark: SparkSession, store: str, k: int = 3) -> DataFrame:
    """movie_id, tag, uses, rank: each movie's ``k`` most used tags, ties kept."""
    uses = (
        normalized_tags(spark, store)
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", "tag")
        .agg(F.count("*").alias("uses"))
    )
    return top_n(uses, k, ["movie_id"], [F.desc("uses")])


def user_tag_vocabulary(spark: SparkSession, store: str, favourites: int = 3) -> DataFrame:
    """user_id, uses, tags, top3_share: per user, the counted tag rows, the distinct
    tags, and the share of the rows that falls on the ``favourites`` most used tags.

    Tags that a user has used equally often are counted together before they are
    ordered, so a bulk tagger's vocabulary is never sorted in one task.
    """
    uses = normalized_tags(spark, store).groupBy("user_id", "tag").agg(F.count("*").alias("_uses"))
    levels = uses.groupBy("user_id", "_uses").agg(F.count("*").alias("_tags"))
    more_used = Window.partitionBy("user_id").orderBy(F.desc("_uses")).rowsBetween(Window.unboundedPreceding, -1)
    places = F.lit(favourites) - F.coalesce(F.sum("_tags").over(more_used), F.lit(0))
    taken = levels.withColumn("_taken", F.least("_tags", F.greatest(places, F.lit(0))))
    total = F.sum(F.col("_uses") * F.col("_tags"))
    return taken.groupBy("user_id").agg(
        total.alias("uses"),
        F.sum("_tags").alias("tags"),
        (F.sum(F.col("_uses") * F.col("_taken")) / total).alias("top3_share"),
    )


def tag_trends_by_year(spark: SparkSession, store: str, k: int = 10) -> DataFrame:
    """year, tag, uses, rank: each UTC year's ``k`` most used tags, ties kept."""
    uses = (
        normalized_tags(spark, store)
        .where(in_calendar_range("ts"))
        .groupBy(utc_year("ts").alias("year"), "tag")
        .agg(F.count("*").alias("uses"))
    )
    return top_n(uses, k, ["year"], [F.desc("uses")])


def tag_genre_association(spark: SparkSession, store: str) -> DataFrame:
    """tag, genre, uses, lift: tag uses on each genre's movies and the lift
    over independence, uses * P / (P_tag * P_genre).

    Tag uses are counted per (movie, tag) before meeting the genre rows; the
    per-tag and per-genre totals are aggregates joined back, and the grand
    total is a scalar subquery.
    """
    per_movie = (
        normalized_tags(spark, store)
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", "tag")
        .agg(F.count("*").alias("_n"))
    )
    genres = movie_genres(tables.catalog(spark, store), distinct=True)
    pairs = (
        per_movie.join(genres, "movie_id")
        .groupBy("tag", "genre")
        .agg(F.sum("_n").alias("uses"))
    )
    by_tag = pairs.groupBy("tag").agg(F.sum("uses").alias("_p_tag"))
    by_genre = pairs.groupBy("genre").agg(F.sum("uses").alias("_p_genre"))
    total = by_genre.agg(F.sum("_p_genre")).scalar()
    return (
        pairs.join(by_tag, "tag")
        .join(by_genre, "genre")
        .select(
            "tag",
            "genre",
            "uses",
            (
                F.col("uses").cast("double") * total / (F.col("_p_tag").cast("double") * F.col("_p_genre"))
            ).alias("lift"),
        )
    )


# Characters up to which a tag is matched by its forms with one character deleted.
# Longer tags are matched by their halves, which takes time linear in their length.
SHORT_TAG = 64


def _matching_keys(tag: F.Column) -> F.Column:
    """Keys of which two tags share at least one if a single inserted, deleted or
    replaced character turns one into the other."""
    length = F.length(tag)
    shortened = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.xxhash64(F.concat(F.substring(tag, F.lit(1), i - 1), F.substring(tag, i + 1, length))),
    )

    def halves(shorter: F.Column) -> F.Column:
        # The edit lies in one half, which leaves the other as it was. Both tags
        # cut by the length of the shorter one.
        first = F.floor(shorter / 2).cast("int")
        return F.array(
            F.xxhash64(shorter, F.lit("first"), F.left(tag, first)),
            F.xxhash64(shorter, F.lit("last"), F.right(tag, shorter - first)),
        )

    none = F.array().cast("array<bigint>")
    return F.array_distinct(
        F.concat(
            F.when(length <= SHORT_TAG + 1, F.concat(F.array(F.xxhash64(tag)), shortened)).otherwise(none),
            F.when(length > SHORT_TAG, F.concat(halves(length), halves(length - 1))).otherwise(none),
        )
    )


def spelling_variants(tags: DataFrame) -> DataFrame:
    """tag_a, tag_b, uses_a, uses_b of every two normalised tags that differ by one
    inserted, deleted or replaced character, tag_a first in binary order.

    Every text is counted once before anything else. Tags meet by shared keys, so
    that most are never compared, and a key that many tags share is spread over
    many tasks.
    """
    texts = tags.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count("*").alias("uses"))
    uses = (
        with_normalized_tag(texts).where(F.col("tag").isNotNull())
        .groupBy("tag").agg(F.sum("uses").alias("uses"))
    )
    keyed = uses.select("tag", "uses", F.explode(_matching_keys(F.col("tag"))).alias("key"))
    return (
        co_occurring_pairs(keyed, "key", "tag", ["uses"])
        .where(F.levenshtein("a", "b", 1) == 1)
        .select(F.col("a").alias("tag_a"), F.col("b").alias("tag_b"), "uses_a", "uses_b")
        .distinct()
    )


def tag_spelling_variants(spark: SparkSession, store: str) -> DataFrame:
    """Pairs of a store's tags that differ by a single character."""
    return spelling_variants(tables.tags(spark, store))
