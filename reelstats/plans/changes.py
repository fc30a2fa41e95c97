"""What newer exports change: catalog rows before they are loaded, and the genre
ranking after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.events import counted_ratings
from reelstats.plans import reports
from reelstats.plans.ingest import latest_export_rows, merge_catalog
from reelstats.sources import exports, tables, workspace


def catalog_changes(catalog: DataFrame, export_lines: DataFrame) -> DataFrame:
    """movie_id, change, title, genres, title_changed, genres_changed for every
    exported id.

    ``change`` is 'added', 'changed' or 'unchanged'. An id that the catalog lists
    more than once has changed if any of its rows differs from the export.
    """
    exported = latest_export_rows(exports.ingest_movies(export_lines))
    listed = catalog.select(
        "movie_id", F.col("title").alias("_title"), F.col("genres").alias("_genres"), F.lit(True).alias("_listed")
    )

    def differs(name: str) -> F.Column:
        return F.bool_or(F.col("_listed").isNotNull() & ~F.col(f"_{name}").eqNullSafe(F.col(name)))

    compared = exported.join(listed, "movie_id", "left").groupBy("movie_id", "title", "genres").agg(
        F.bool_or("_listed").alias("_listed"),
        differs("title").alias("title_changed"),
        differs("genres").alias("genres_changed"),
    )
    change = (
        F.when(F.col("_listed").isNull(), "added")
        .when(F.col("title_changed") | F.col("genres_changed"), "changed")
        .otherwise("unchanged")
    )
    return compared.select("movie_id", change.alias("change"), "title", "genres", "title_changed", "genres_changed")


def catalog_export_changes(spark: SparkSession, store: str) -> DataFrame:
    """What loading the store's newer catalog export would change."""
    return catalog_changes(tables.catalog(spark, store), tables.catalog_lines(spark, store))


def rating_totals(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """movie_id and the sum and number of its ratings, without the new ones
    (sum_before, num_before) and with them (sum_after, num_after)."""
    old = counted_ratings(ratings).select("movie_id", "rating", F.lit(True).alias("_old"))
    new = new_ratings.select("movie_id", "rating", F.lit(False).alias("_old"))
    return old.unionByName(new).groupBy("movie_id").agg(
        F.sum(F.when(F.col("_old"), F.col("rating"))).alias("sum_before"),
        F.count_if("_old").alias("num_before"),
        F.sum("rating").alias("sum_after"),
        F.count("*").alias("num_after"),
    )


def ranking_changes(
    catalog: DataFrame, new_catalog: DataFrame, totals: DataFrame, threshold: float = reports.DEFAULT_THRESHOLD
) -> DataFrame:
    """genre, movie_id, num_before, num_after, avg_before, avg_after of every movie
    that counts differently for a genre of the ranking than before.

    ``totals`` comes from ``rating_totals``. A movie adds one to a genre for each
    time that its catalog rows list it, if its average reaches ``threshold``.
    """

    def shares(listed: DataFrame, when: str) -> DataFrame:
        stats = totals.where(F.col(f"num_{when}") > 0).select(
            "movie_id", F.col(f"sum_{when}").alias("rating_sum"), F.col(f"num_{when}").alias("num")
        )
        rows = reports.qualified_genre_rows(listed, stats, threshold)
        return rows.groupBy("genre", "movie_id").agg(F.count("*").alias(f"share_{when}"))

    def share(when: str) -> F.Column:
        return F.coalesce(F.col(f"share_{when}"), F.lit(0).cast("bigint"))

    changed = (
        shares(catalog, "before").join(shares(new_catalog, "after"), ["genre", "movie_id"], "full")
        .where(share("before") != share("after"))
    )
    return changed.join(totals, "movie_id").select(
        "genre", "movie_id", share("before").alias("num_before"), share("after").alias("num_after"),
        F.try_divide("sum_before", "num_before").alias("avg_before"),
        F.try_divide("sum_after", "num_after").alias("avg_after"),
    )


def genre_ranking_changes(spark: SparkSession, store: str) -> DataFrame:
    """What a store's newer catalog and rating exports change in its genre ranking.

    The rating totals, one row per movie, are saved first, so that the ratings are
    read once."""
    path = f"{workspace.new_run_folder(spark, 'genre_ranking_changes')}/totals"
    new_ratings = exports.ingest_ratings(tables.rating_lines(spark, store))
    rating_totals(tables.ratings(spark, store), new_ratings).write.parquet(path)
    catalog = tables.catalog(spark, store)
    new_catalog = merge_catalog(catalog, tables.catalog_lines(spark, store))
    return ranking_changes(catalog, new_catalog, spark.read.parquet(path))
