"""One document per catalog movie, for a website or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.catalog import movie_genres
from reelstats.operators.events import counted_ratings, not_nan
from reelstats.plans.tag_stats import top_tags_per_movie
from reelstats.sources import tables, workspace

PROFILE = (
    "movie_id BIGINT, titles ARRAY<STRING>, genres ARRAY<STRING>, ratings BIGINT, avg_rating DOUBLE, "
    "tags ARRAY<STRUCT<uses: BIGINT, tag: STRING>>"
)


def profiles(catalog: DataFrame, ratings: DataFrame, top_tags: DataFrame) -> DataFrame:
    """movie_id, titles, genres, ratings, avg_rating, tags for every catalog id.

    ``top_tags`` holds movie_id, tag and uses. Titles and genres are distinct and
    in order, tags go from most to least used. A movie without ratings has 0 of
    them and no average; lists may be empty but are never null.
    """
    titles = catalog.groupBy("movie_id").agg(F.sort_array(F.collect_set("title")).alias("titles"))
    genres = movie_genres(catalog).groupBy("movie_id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    rated = counted_ratings(ratings).where(not_nan("rating")).groupBy("movie_id").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")
    )
    by_use = F.sort_array(F.collect_list(F.struct((-F.col("uses")).alias("less"), "tag", "uses")))
    tags = top_tags.groupBy("movie_id").agg(
        F.transform(by_use, lambda x: F.struct(x["uses"].alias("uses"), x["tag"].alias("tag"))).alias("tags")
    )
    joined = titles.join(genres, "movie_id", "left").join(rated, "movie_id", "left").join(tags, "movie_id", "left")
    return joined.select(
        "movie_id", "titles", F.coalesce("genres", F.array()).alias("genres"),
        F.coalesce("ratings", F.lit(0)).alias("ratings"), "avg_rating", F.coalesce("tags", F.array()).alias("tags"),
    )


def movie_profiles(spark: SparkSession, store: str) -> DataFrame:
    """A store's movie documents, written as JSON Lines in a fresh folder under the
    shared folder and read back."""
    path = workspace.new_run_folder(spark, "movie_profiles")
    top_tags = top_tags_per_movie(spark, store)
    profiles(tables.catalog(spark, store), tables.ratings(spark, store), top_tags).write.json(path)
    return spark.read.schema(PROFILE).json(path)
