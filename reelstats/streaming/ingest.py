"""Continuous ingest of export files.

An export file lands in a folder as a Parquet file of its lines (``file``,
``line_no``, ``value``; ``file`` may also be a ``file=`` partition folder).
Each stream parses the lines exactly as the batch ingest jobs do and appends
the rows to a Parquet table through Spark's file sink, whose commit log in
the checkpoint folder makes every file count exactly once across stops and
restarts. Malformed lines go to a quarantine table by a second stream over
the same landing folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstats.sources import exports

LINES_SCHEMA = "file STRING, line_no BIGINT, value STRING"


def export_lines(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the export lines landing under ``landing``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


@dataclass
class IngestStreams:
    rows: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self) -> None:
        self.rows.awaitTermination()
        self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.rows.stop()
        self.quarantine.stop()


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool, every: str) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start(path)


def start_ingest(
    spark: SparkSession,
    source: str,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    every: str = "1 minute",
    tz: str = "UTC",
) -> IngestStreams:
    """Start the ingest of ``source`` ("movies", "ratings" or "tags") exports.

    Parsed rows are appended to ``table`` with the batch job's columns, and
    dropped lines (source, file, line_no, value) to ``quarantine``. With
    ``available_now`` the streams process what has landed and stop;
    otherwise they poll every ``every``.
    """
    ingest = {
        exports.MOVIES: exports.ingest_movies,
        exports.RATINGS: lambda lines: exports.ingest_ratings(lines, tz),
        exports.TAGS: lambda lines: exports.ingest_tags(lines, tz),
    }[source]
    rows = ingest(export_lines(spark, landing, files_per_batch))
    bad = exports.rejected_lines(export_lines(spark, landing, files_per_batch), source)
    return IngestStreams(
        _start(rows, table, f"{checkpoint}/rows", available_now, every),
        _start(bad, quarantine, f"{checkpoint}/quarantine", available_now, every),
    )


def read_ingested(spark: SparkSession, table: str, source: str) -> DataFrame:
    """The committed rows of an ingest stream's table."""
    return spark.read.schema(exports.INGEST_SCHEMAS[source]).parquet(table)
