"""Reading the stored tables.

A *store* is a folder that holds one Parquet dataset per table, named
``<table>.parquet``. The schemas below are what the jobs rely on; reads select
only the columns a job needs, so Parquet column pruning and filter pushdown
apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG = "movie_catalog"
RATINGS = "movie_ratings"
TAGS = "movie_tags"
CATALOG_LINES = "catalog_lines"
RATING_LINES = "rating_lines"
TAG_LINES = "tag_lines"

SCHEMAS = {
    CATALOG: "movie_id BIGINT, title STRING, genres STRING",
    RATINGS: "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    TAGS: "user_id BIGINT, movie_id BIGINT, tag STRING, ts BIGINT",
    CATALOG_LINES: "file STRING, line_no BIGINT, value STRING",
    RATING_LINES: "file STRING, line_no BIGINT, value STRING",
    TAG_LINES: "file STRING, line_no BIGINT, value STRING",
}


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read one table of a store with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(store, name))


def catalog(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, CATALOG)


def ratings(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, RATINGS)


def tags(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, TAGS)


def catalog_lines(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, CATALOG_LINES)


def rating_lines(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, RATING_LINES)


def tag_lines(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, TAG_LINES)


def text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read CSV export files as raw lines: ``file``, ``line_no``, ``value``.

    Large files are split across tasks. Each task's run of lines from one
    file is a *chunk*; a small per-chunk count (one row per input split) gives
    every chunk the number of lines before it in its file, so line numbers are
    exact without gathering a whole file into one task. The line break is
    ``\\n``; a trailing carriage return stays in the value.

    Numbering reads the files twice. With ``numbered=False`` they are read once
    and ``line_no`` is null, for jobs that do not return it.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.input_file_name().alias("file"),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value"),
        )
    )
    if not numbered:
        return raw.select("file", F.lit(None).cast("bigint").alias("line_no"), "value")
    chunks = raw.groupBy("file", "_part").agg(
        F.count("*").alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("file").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunks.select(
        "file",
        "_part",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    # One row per input split: bounded by the number of tasks of the scan.
    return raw.join(F.broadcast(offsets), ["file", "_part"]).select(
        "file",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "value",
    )
