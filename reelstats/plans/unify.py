"""Movies that the catalog lists under several ids, moved to one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.tags import with_normalized_tag
from reelstats.operators.components import component_roots
from reelstats.operators.joins import DEFAULT_BROADCAST_ROWS
from reelstats.sources import tables, workspace

# Titles without a release year are too short to tell two movies apart.
_ENDS_IN_YEAR = r"\([0-9]{4}\)\z"


def main_ids(catalog: DataFrame) -> DataFrame:
    """movie_id, main_id for every id of the catalog.

    Ids that share a title with its release year are one movie, and so are ids
    connected over several titles; ``main_id`` is the smallest of them. Case,
    white space and Unicode composition of titles do not matter, nor do genres.
    """
    titles = (
        with_normalized_tag(catalog.select("movie_id", "title"), "title", "title")
        .where(F.col("movie_id").isNotNull() & F.col("title").rlike(_ENDS_IN_YEAR))
        .distinct()
    )
    first = titles.groupBy("title").agg(F.min("movie_id").alias("first_id"))
    same = component_roots(titles.join(first, "title"), "movie_id", "first_id")
    ids = catalog.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return ids.join(same.withColumnRenamed("node", "movie_id"), "movie_id", "left").select(
        "movie_id", F.coalesce("component", "movie_id").alias("main_id")
    )


def with_main_ids(events: DataFrame, ids: DataFrame) -> DataFrame:
    """``events`` with each movie_id replaced by its main_id. All rows stay; ids
    that ``ids`` does not hold, and null ids, stay as they are.

    Only ids that change are joined. They are broadcast if there are few enough;
    otherwise Spark plans the join and splits popular movies while it runs.
    """
    moved = ids.where(F.col("movie_id") != F.col("main_id"))
    if moved.count() <= DEFAULT_BROADCAST_ROWS:
        moved = F.broadcast(moved)
    return events.join(moved, "movie_id", "left").select(
        *(F.coalesce("main_id", "movie_id").alias(c) if c == "movie_id" else c for c in events.columns)
    )


def write_unified(catalog: DataFrame, ratings: DataFrame, tags: DataFrame, root: str) -> DataFrame:
    """Write the ratings and tags with main ids as tables of the store ``root``,
    replacing earlier ones there, and return the ids (movie_id, main_id), which
    are saved beside them as ``main_ids``."""
    spark = catalog.sparkSession
    path = tables.table_path(root, "main_ids")
    main_ids(catalog).write.mode("overwrite").parquet(path)
    ids = spark.read.parquet(path)
    for name, events in ((tables.RATINGS, ratings), (tables.TAGS, tags)):
        with_main_ids(events, ids).write.mode("overwrite").parquet(tables.table_path(root, name))
    return ids


def unify_duplicate_movies(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, main_id of a store's catalog; its ratings and tags with main ids
    are written to a fresh folder under the shared folder."""
    root = workspace.new_run_folder(spark, "unify_duplicate_movies")
    return write_unified(tables.catalog(spark, store), tables.ratings(spark, store), tables.tags(spark, store), root)
