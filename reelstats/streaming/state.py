"""Stateful streams: running rating stats, yearly top lists, catalog upserts,
daily counts closed by a watermark, and user sessions.

Running totals live in Spark's checkpointed state store, on the executors' disks,
so that they may outgrow the memory. Streams that
publish updates do so from ``foreachBatch`` into folders keyed by the
micro-batch id, written in overwrite mode: when a batch is replayed after a
restart it rewrites the same folder with the same rows, so nothing is
counted twice. The current table is the latest published row per key. Every
``COMPACT_EVERY`` batches that table is saved as a whole, and readers start from
there, so what they read does not grow with the age of the stream. Folders of
earlier batches are then no longer read and can be deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators.catalog import titled_movies
from reelstats.operators.events import counted_ratings, counted_tags
from reelstats.plans import reports
from reelstats.sources import exports, tables, versions
from reelstats.streaming.ingest import export_lines

_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # One limit for all partitions that an executor holds, not one for each.
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows costs a lookup for every row written.
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

BATCH = "batch_id"
# Batches after which the current table is saved as a whole.
COMPACT_EVERY = 20

STATS = "movie_id BIGINT, year INT, rating_sum DOUBLE, num BIGINT"
ACTIVITY = "movie_id BIGINT, year INT, tot BIGINT"
LISTS = "year INT, movies ARRAY<STRUCT<tot: BIGINT, title: STRING>>"


def event_stream(
    spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of rating or tag rows landing as Parquet files under ``landing``.

    ``table`` is ``tables.RATINGS`` or ``tables.TAGS`` and gives the schema.
    """
    reader = spark.readStream.schema(tables.SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk. A stream takes over the
    session's settings when it starts; later ones get back what was set before."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(
    df: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str,
    available_now: bool,
    every: str,
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    with state_on_disk(df.sparkSession):
        return writer.start()


def latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the greatest batch id that published it, with that
    batch id."""
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"), F.max(BATCH).alias(BATCH))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values], BATCH)


def published_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The table last saved as a whole and all rows published since, with their
    batch ids; no rows if no batch has been published yet."""
    schema = f"{schema}, {BATCH} BIGINT"
    try:
        changes = spark.read.schema(schema).parquet(f"{output}/changes")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    version = versions.current_version(spark, f"{output}/compacted")
    if version is None:
        return changes
    compacted = spark.read.schema(schema).parquet(versions.version_path(f"{output}/compacted", version))
    through = compacted.agg(F.max(BATCH)).first()[0]
    return compacted if through is None else compacted.unionByName(changes.where(F.col(BATCH) > through))


def publish_rows(
    batch: DataFrame, batch_id: int, output: str, schema: str, keys: list[str], by: tuple[str, ...] = ()
) -> None:
    """Publish the rows that a batch changed, in folders per value of ``by``."""
    batch.write.mode("overwrite").partitionBy(*by).parquet(f"{output}/changes/{BATCH}={batch_id}")
    if (batch_id + 1) % COMPACT_EVERY == 0:
        current = latest_rows(published_rows(batch.sparkSession, output, schema), keys)
        # In order, so that readers can skip files by key.
        versions.write_version(current.sort(*keys), f"{output}/compacted")


# Running rating stats -------------------------------------------------------


def start_rating_stats(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    every: str = "1 minute",
) -> StreamingQuery:
    """Keep (movie_id, year) rating sums and counts up to date.

    The totals are state, updated by each micro-batch; the updated rows of a
    batch are published under ``output``. Late rows of any age still count,
    so no watermark limits the state, which holds one row per movie and year.
    """
    events = counted_ratings(event_stream(spark, landing, tables.RATINGS, files_per_batch))
    totals = events.groupBy("movie_id", "year").agg(
        F.sum("rating").alias("rating_sum"), F.count("*").alias("num")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_rows(batch, batch_id, output, STATS, ["year", "movie_id"])

    return _run(totals, publish, checkpoint, "update", available_now, every)


def read_rating_stats(spark: SparkSession, output: str) -> DataFrame:
    """movie_id, year, rating_sum, num as last published."""
    changes = published_rows(spark, output, STATS)
    return latest_rows(changes, ["movie_id", "year"]).select("movie_id", "year", "rating_sum", "num")


# Yearly top lists -----------------------------------------------------------


def start_top_movies(
    spark: SparkSession,
    rating_landing: str,
    tag_landing: str,
    catalog: DataFrame,
    output: str,
    checkpoint: str,
    n: int = reports.DEFAULT_N,
    files_per_batch: int | None = None,
    available_now: bool = False,
    every: str = "1 minute",
) -> StreamingQuery:
    """Keep each year's top ``n`` movies (ties kept) current.

    Activity counts per (movie, year) are state. Each batch publishes its
    updated counts under ``output/activity`` (partitioned by year), then
    recomputes and publishes the lists of just the years it touched under
    ``output/lists``; the lists of other years cannot have changed.
    """
    ratings = counted_ratings(event_stream(spark, rating_landing, tables.RATINGS, files_per_batch))
    tags = counted_tags(event_stream(spark, tag_landing, tables.TAGS, files_per_batch))
    both = ratings.select("movie_id", "year").unionByName(tags.select("movie_id", "year"))
    counts = both.groupBy("movie_id", "year").agg(F.count("*").alias("tot"))
    titles = titled_movies(catalog)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            publish_counts(batch, batch_id)
        finally:
            batch.unpersist()

    def publish_counts(batch: DataFrame, batch_id: int) -> None:
        years = batch.select("year").distinct()
        # The touched years: at most one per calendar year, a short list that
        # prunes the activity folders to read.
        touched_years = [r.year for r in years.collect()]
        publish_rows(batch, batch_id, f"{output}/activity", ACTIVITY, ["year", "movie_id"], by=("year",))
        history = published_rows(spark, f"{output}/activity", ACTIVITY).where(F.col("year").isin(touched_years))
        current = latest_rows(history, ["movie_id", "year"])
        top = reports.top_n_rows(current, n, reports.KEEP)
        lists = reports.nest_by_year(reports.titled_entries(top, titles))
        # Years whose entries all lack a title still get an (empty) list, so
        # an older list of that year is replaced.
        touched = years.join(lists, "year", "left").select(
            "year",
            F.coalesce(
                "movies", F.array().cast("array<struct<tot:bigint,title:string>>")
            ).alias("movies"),
        )
        publish_rows(touched, batch_id, f"{output}/lists", LISTS, ["year"])

    return _run(counts, publish, checkpoint, "update", available_now, every)


def read_top_movies(spark: SparkSession, output: str) -> DataFrame:
    """year, movies: each year's latest published list; years without entries
    are absent."""
    lists = latest_rows(published_rows(spark, f"{output}/lists", LISTS), ["year"])
    return lists.where(F.size("movies") > 0).select("year", "movies").orderBy("year")


# Catalog upserts ------------------------------------------------------------

def start_catalog_upsert(
    spark: SparkSession,
    catalog: DataFrame,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    every: str = "1 minute",
) -> StreamingQuery:
    """Apply each arriving catalog export as an upsert by movie id.

    Every batch writes a full new version of the catalog under
    ``output/versions`` and its dropped lines under ``output/quarantine``.
    An exported id keeps the row of its greatest (file, line_no) seen so
    far, whatever order files arrive in, so replaying a batch or applying a
    file twice changes nothing. Version 0's base is ``catalog``.
    """
    lines = export_lines(spark, landing, files_per_batch)
    parsed = exports.parse_lines(lines, exports.MOVIES)
    base = catalog.select(
        "movie_id", "title", "genres",
        F.lit(None).cast("string").alias("_file"), F.lit(None).cast("bigint").alias("_line_no"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        exports.rejected_lines(batch.select("file", "line_no", "value"), exports.MOVIES).write.mode(
            "overwrite"
        ).parquet(f"{output}/quarantine/{BATCH}={batch_id}")
        previous = (
            base if batch_id == 0
            else spark.read.parquet(f"{output}/versions/{BATCH}={batch_id - 1}")
        )
        arrived = exports.ingest_movies(batch.select("file", "line_no", "value")).select(
            "movie_id", "title", "genres",
            F.col("file").alias("_file"), F.col("line_no").alias("_line_no"),
        )
        exported = previous.where(F.col("_file").isNotNull()).unionByName(arrived)
        best = exported.groupBy("movie_id").agg(
            F.max(F.struct("_file", "_line_no", "title", "genres")).alias("_row")
        ).select(
            "movie_id", "_row.title", "_row.genres", "_row._file", "_row._line_no"
        )
        kept = previous.where(F.col("_file").isNull()).join(best.select("movie_id"), "movie_id", "left_anti")
        kept.unionByName(best).write.mode("overwrite").parquet(
            f"{output}/versions/{BATCH}={batch_id}"
        )
        batch.unpersist()

    return _run(parsed, publish, checkpoint, "append", available_now, every)


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    """movie_id, title, genres of the latest catalog version."""
    versions = spark.read.parquet(f"{output}/versions")
    last = versions.agg(F.max(BATCH)).scalar()
    return versions.where(F.col(BATCH) == last).select("movie_id", "title", "genres")


# Windows closed by a watermark ----------------------------------------------


def _with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", F.timestamp_seconds("ts"))


def start_daily_activity(
    spark: SparkSession,
    rating_landing: str,
    tag_landing: str,
    output: str,
    checkpoint: str,
    lateness: str = "1 day",
    files_per_batch: int | None = None,
    available_now: bool = False,
    every: str = "1 minute",
) -> StreamingQuery:
    """Count ratings and tags per UTC day; a day is written once the
    watermark (latest event time minus ``lateness``) passes its end, and
    events older than the watermark are dropped."""
    ratings = counted_ratings(event_stream(spark, rating_landing, tables.RATINGS, files_per_batch))
    tags = counted_tags(event_stream(spark, tag_landing, tables.TAGS, files_per_batch))
    # A watermark per input: the stream waits for the slower one, so neither
    # makes the other's events late.
    rated, tagged = (
        _with_event_time(events.select("ts", F.lit(is_rating).alias("is_rating"))).withWatermark("event_time", lateness)
        for events, is_rating in ((ratings, True), (tags, False))
    )
    events = rated.unionByName(tagged)
    daily = events.groupBy(F.window("event_time", "1 day").alias("w")).agg(
        F.count_if("is_rating").alias("ratings"), F.count_if(~F.col("is_rating")).alias("tags")
    ).select(
        F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"),
        "ratings",
        "tags",
    )
    writer = daily.writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    with state_on_disk(spark):
        return writer.start(output)


def start_user_sessions(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    gap: str = "30 minutes",
    lateness: str = "1 hour",
    files_per_batch: int | None = None,
    available_now: bool = False,
    every: str = "1 minute",
) -> StreamingQuery:
    """Close each user's rating sessions once ``gap`` passes without a
    rating (by event time, behind a watermark of ``lateness``); each closed
    session is written once: user_id, session_start, session_end, ratings."""
    ratings = counted_ratings(event_stream(spark, landing, tables.RATINGS, files_per_batch), "user_id")
    events = _with_event_time(ratings.select("user_id", "ts")).withWatermark("event_time", lateness)
    sessions = events.groupBy("user_id", F.session_window("event_time", gap)).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count("*").alias("ratings"),
    ).select("user_id", "session_start", "session_end", "ratings")
    writer = sessions.writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    with state_on_disk(spark):
        return writer.start(output)


__all__ = [
    "latest_rows",
    "read_catalog",
    "read_rating_stats",
    "read_top_movies",
    "start_catalog_upsert",
    "start_daily_activity",
    "start_rating_stats",
    "start_top_movies",
    "start_user_sessions",
]
