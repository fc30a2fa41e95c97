"""Jobs that read CSV export lines, audit them and merge them into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions.time import event_year, in_calendar_range
from reelstats.operators.events import current_ratings
from reelstats.sources import exports, tables, versions, workspace


def ingest_movies(spark: SparkSession, store: str) -> DataFrame:
    """file, line_no, movie_id, title, genres of every parsable catalog line."""
    return exports.ingest_movies(tables.catalog_lines(spark, store))


def ingest_ratings(spark: SparkSession, store: str) -> DataFrame:
    """file, line_no, movie_id, year, rating of every parsable rating line."""
    return exports.ingest_ratings(tables.rating_lines(spark, store))


def ingest_tags(spark: SparkSession, store: str) -> DataFrame:
    """file, line_no, movie_id, year of every parsable tag line."""
    return exports.ingest_tags(tables.tag_lines(spark, store))


def _all_lines(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.catalog_lines(spark, store),
        tables.rating_lines(spark, store),
        tables.tag_lines(spark, store),
    )


def split_csv_fields(spark: SparkSession, store: str) -> DataFrame:
    """file, line_no, fields for every line of the three exports."""
    movies, ratings, tags = _all_lines(spark, store)
    return (
        exports.split_fields(movies)
        .unionByName(exports.split_fields(ratings))
        .unionByName(exports.split_fields(tags))
    )


def ingest_exports(
    movie_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame, root: str
) -> DataFrame:
    """Write the parsed movies, ratings and tags under ``root`` and, beside
    them, every dropped line in ``root/quarantine``; returns the quarantine.
    """
    spark = movie_lines.sparkSession
    exports.ingest_movies(movie_lines).write.mode("overwrite").parquet(f"{root}/movies")
    exports.ingest_ratings(rating_lines).write.mode("overwrite").parquet(f"{root}/ratings")
    exports.ingest_tags(tag_lines).write.mode("overwrite").parquet(f"{root}/tags")
    quarantine = exports.quarantine_lines(movie_lines, rating_lines, tag_lines)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def quarantine_malformed_lines(spark: SparkSession, store: str) -> DataFrame:
    """source, file, line_no, value of every line an ingest job drops,
    written as a quarantine table beside the ingested tables in a fresh
    folder under the shared folder."""
    root = workspace.new_run_folder(spark, "ingest")
    return ingest_exports(*_all_lines(spark, store), root)


def ingest_file_summary(spark: SparkSession, store: str) -> DataFrame:
    """source, file, lines, kept, dropped per export file."""
    return exports.ingest_file_summary(*_all_lines(spark, store))


# Lines per block when tracking the running maximum time within a file.
LATE_AUDIT_BLOCK = 65536


def late_events(ratings: DataFrame, tolerance_seconds: int = 86400) -> DataFrame:
    """Parsed rating lines whose time lies more than ``tolerance_seconds``
    behind the latest time of the kept lines before them in the same file.

    ``ratings`` holds file, line_no and ts. Files are cut into blocks of
    consecutive lines: a small table of per-block maxima gives each block the
    latest time before it, and a running maximum inside the block does the
    rest, so no task ever holds more than one block of a file.
    """
    blocked = ratings.withColumn("_block", F.floor(F.col("line_no") / LATE_AUDIT_BLOCK))
    block_max = blocked.groupBy("file", "_block").agg(F.max("ts").alias("_block_max"))
    before_block = Window.partitionBy("file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = block_max.select(
        "file", "_block", F.max("_block_max").over(before_block).alias("_prior_max")
    )
    before_line = Window.partitionBy("file", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running = blocked.withColumn("_run_max", F.max("ts").over(before_line))
    latest_before = F.greatest(F.col("_prior_max"), F.col("_run_max"))
    return (
        running.join(prior, ["file", "_block"])
        .withColumn("_latest_before", latest_before)
        .where(F.col("ts") < F.col("_latest_before") - F.lit(tolerance_seconds))
        .select(
            "file",
            "line_no",
            "ts",
            (F.col("_latest_before") - F.col("ts")).alias("lag_seconds"),
        )
    )


def late_event_audit(spark: SparkSession, store: str) -> DataFrame:
    """file, line_no, ts, lag_seconds of rating lines a day or more out of order."""
    parsed = exports.rating_events(tables.rating_lines(spark, store))
    return late_events(parsed.select("file", "line_no", "ts"))


def event_years(spark: SparkSession, store: str, tz: str = "UTC") -> DataFrame:
    """Every rating row with a representable time, with its calendar year in ``tz``.

    Columns: user_id, movie_id, rating, ts, year. The year follows the local
    wall clock of ``tz`` (daylight saving applied), not the session zone.
    """
    ratings = tables.ratings(spark, store)
    return ratings.where(in_calendar_range("ts")).select(
        "user_id", "movie_id", "rating", "ts", event_year("ts", tz).alias("year")
    )


def event_years_rome(spark: SparkSession, store: str) -> DataFrame:
    """``event_years`` in the Europe/Rome zone."""
    return event_years(spark, store, "Europe/Rome")


def dedupe_ratings_latest(spark: SparkSession, store: str) -> DataFrame:
    """user_id, movie_id, rating, ts: each user's current rating of each movie."""
    return current_ratings(tables.ratings(spark, store))


def latest_export_rows(export: DataFrame) -> DataFrame:
    """For each movie id, the parsed export row with the greatest (file, line_no)."""
    best = export.groupBy("movie_id").agg(
        F.max(F.struct("file", "line_no", "title", "genres")).alias("_row")
    )
    return best.select("movie_id", F.col("_row.title").alias("title"), F.col("_row.genres").alias("genres"))


def merge_catalog(catalog: DataFrame, export_lines: DataFrame) -> DataFrame:
    """The catalog with an export applied as an upsert by movie id.

    Exported ids take the title and genres of their latest export line and
    appear once; other ids keep their rows exactly, repeats and nulls
    included. Applying the same export twice gives the same table.
    """
    exported = latest_export_rows(exports.ingest_movies(export_lines))
    kept = catalog.join(exported.select("movie_id"), "movie_id", "left_anti")
    return kept.select("movie_id", "title", "genres").unionByName(exported)


def apply_catalog_export(
    catalog: DataFrame, export_lines: DataFrame, table_root: str, quarantine_root: str
) -> DataFrame:
    """Upsert an export into the catalog table kept as versions at
    ``table_root``: the merged catalog becomes the next version as a whole,
    and the export lines that do not parse are written to
    ``quarantine_root/v=<version>``. Returns the new version's rows."""
    spark = catalog.sparkSession
    version = versions.write_version(merge_catalog(catalog, export_lines), table_root)
    exports.rejected_lines(export_lines, exports.MOVIES).write.mode("overwrite").parquet(
        versions.version_path(quarantine_root, version)
    )
    return versions.read_current(spark, table_root)


def merge_catalog_export(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, title, genres of the catalog merged with its newer export,
    written as a new catalog version in a fresh folder under the shared
    folder."""
    root = workspace.new_run_folder(spark, "merge_catalog_export")
    return apply_catalog_export(
        tables.catalog(spark, store),
        tables.catalog_lines(spark, store),
        f"{root}/movie_catalog",
        f"{root}/quarantine",
    )


def merge_ratings(store_ratings: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Each user's current rating per movie after applying a ratings export.

    Candidates are the valid store rows and the export lines whose user,
    movie, rating and time parse. The greatest time wins; on equal time an
    export line beats a store row, a later export line (file, line_no) beats
    an earlier one, and among store rows the greatest rating wins (NaN
    highest). One max over a struct per pair: combined map-side, exact.
    """
    valid = store_ratings.where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & in_calendar_range("ts")
    ).select(
        "user_id",
        "movie_id",
        F.struct(
            F.col("ts"),
            F.lit(0).alias("origin"),
            F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("rating"),
        ).alias("_c"),
    )
    exported = exports.rating_events(export_lines, require_user=True).select(
        "user_id",
        "movie_id",
        F.struct(
            F.col("ts"),
            F.lit(1).alias("origin"),
            F.col("file"),
            F.col("line_no"),
            F.col("rating"),
        ).alias("_c"),
    )
    best = valid.unionByName(exported).groupBy("user_id", "movie_id").agg(F.max("_c").alias("_c"))
    return best.select(
        "user_id", "movie_id", F.col("_c.rating").alias("rating"), F.col("_c.ts").alias("ts")
    )


def apply_rating_export(
    ratings: DataFrame, export_lines: DataFrame, table_root: str, quarantine_root: str
) -> DataFrame:
    """Upsert a ratings export into the ratings table kept as versions at
    ``table_root``; unparsable export lines go to ``quarantine_root``.
    Returns the new version's rows."""
    spark = ratings.sparkSession
    version = versions.write_version(merge_ratings(ratings, export_lines), table_root)
    exports.rejected_lines(export_lines, exports.RATINGS, require_user=True).write.mode(
        "overwrite"
    ).parquet(versions.version_path(quarantine_root, version))
    return versions.read_current(spark, table_root)


def merge_rating_export(spark: SparkSession, store: str) -> DataFrame:
    """user_id, movie_id, rating, ts of the ratings store merged with its
    export, written as a new ratings version in a fresh folder under the
    shared folder."""
    root = workspace.new_run_folder(spark, "merge_rating_export")
    return apply_rating_export(
        tables.ratings(spark, store),
        tables.rating_lines(spark, store),
        f"{root}/movie_ratings",
        f"{root}/quarantine",
    )
