"""Reports kept up to date from saved totals.

The totals hold what both reports need and nothing else: rating sums and counts
and tag counts per movie and year, and the catalog. New export files are added to
them, so a refresh reads the new lines and the totals but never the stored ratings
and tags. The totals are a few tables written together as one version; the list
of applied files is one of them. A version counts only once it is complete, so a
file is either in the totals and in the list, or in neither, however a run ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.aggregates import rating_stats, tag_counts
from reelstats.operators.events import counted_ratings, counted_tags
from reelstats.operators.ranking import KEEP
from reelstats.plans import report_job, reports
from reelstats.sources import exports, sinks, tables, versions, workspace

_APPLIED_SCHEMA = "source STRING, file STRING, batch STRING"
# Where a catalog row came from: null for rows that no export has replaced.
_ORIGIN = "CAST(NULL AS STRING) AS file", "CAST(NULL AS BIGINT) AS line_no"


def start_totals(catalog: DataFrame, ratings: DataFrame, tags: DataFrame, root: str) -> None:
    """Save the totals of the stored history as a new version at ``root``. The
    only step that reads the stored ratings and tags."""
    spark = catalog.sparkSession
    versions.write_tables(
        {
            "ratings": rating_stats(counted_ratings(ratings)),
            "tags": tag_counts(counted_tags(tags)),
            "catalog": catalog.selectExpr("movie_id", "title", "genres", *_ORIGIN),
            "applied": spark.createDataFrame([], _APPLIED_SCHEMA),
        },
        f"{root}/totals",
    )


def read_totals(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current totals: ``ratings``, ``tags``, ``catalog`` or ``applied``."""
    version = versions.current_version(spark, f"{root}/totals")
    if version is None:
        raise FileNotFoundError(f"no totals under {root}")
    return spark.read.parquet(f"{versions.version_path(f'{root}/totals', version)}/{name}")


def _with_exported(catalog: DataFrame, exported: DataFrame) -> DataFrame:
    """The catalog after an export. Every exported id has one row, from its line
    with the greatest (file, line_no) of all exports so far, so the order in which
    files arrive does not matter."""
    columns = ["movie_id", "title", "genres", "file", "line_no"]
    latest = (
        catalog.where("file IS NOT NULL").select(columns).unionByName(exported.select(columns))
        .groupBy("movie_id").agg(F.max(F.struct("file", "line_no", "title", "genres")).alias("row"))
        .select("movie_id", "row.title", "row.genres", "row.file", "row.line_no")
    )
    untouched = catalog.where("file IS NULL").join(latest.select("movie_id"), "movie_id", "left_anti")
    return untouched.select(columns).unionByName(latest)


def apply_exports(movie_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame, root: str) -> int:
    """Add the export files behind the given lines to the totals at ``root`` and
    return how many were new.

    A file is known by its name and source and counts once: files applied before
    are skipped, also if they are given again. The lines of a file must be given
    together. Lines that do not parse are kept as quarantine (``read_quarantine``).
    """
    spark = movie_lines.sparkSession
    applied = read_totals(spark, root, "applied")
    given = {exports.MOVIES: movie_lines, exports.RATINGS: rating_lines, exports.TAGS: tag_lines}
    new, files = {}, None
    for source, lines in given.items():
        done = applied.where(F.col("source") == source).select("file")
        new[source] = lines.join(done, "file", "left_anti")
        names = new[source].select(F.lit(source).alias("source"), "file").distinct()
        files = names if files is None else files.unionByName(names)
    batch = uuid.uuid4().hex
    files = files.withColumn("batch", F.lit(batch)).persist()
    try:
        count = files.count()
        if count:
            exports.quarantine_lines(*new.values()).write.parquet(f"{root}/quarantine/{batch}")
            versions.write_tables(
                {
                    "ratings": _added(
                        read_totals(spark, root, "ratings"), rating_stats(exports.ingest_ratings(new[exports.RATINGS]))
                    ),
                    "tags": _added(read_totals(spark, root, "tags"), tag_counts(exports.ingest_tags(new[exports.TAGS]))),
                    "catalog": _with_exported(
                        read_totals(spark, root, "catalog"), exports.ingest_movies(new[exports.MOVIES])
                    ),
                    "applied": applied.unionByName(files),
                },
                f"{root}/totals",
            )
    finally:
        files.unpersist()
    return count


def _added(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Totals per movie and year of both tables together."""
    sums = [c for c in totals.columns if c not in ("movie_id", "year")]
    return totals.unionByName(more).groupBy("movie_id", "year").agg(*(F.sum(c).alias(c) for c in sums))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """source, file, line_no, value of every line of the applied files that did
    not parse; None before the first export."""
    batches = [r.batch for r in read_totals(spark, root, "applied").select("batch").distinct().collect()]
    return spark.read.parquet(*(f"{root}/quarantine/{batch}" for batch in batches)) if batches else None


def write_reports(
    spark: SparkSession,
    root: str,
    output: str,
    threshold: float = reports.DEFAULT_THRESHOLD,
    n: int = reports.DEFAULT_N,
    ties: str = KEEP,
    fmt: str = sinks.JSON,
) -> DataFrame:
    """Write both reports from the totals at ``root``, replacing the files under
    ``output``, and return their lines."""
    catalog, stats, tags = (read_totals(spark, root, name) for name in ("catalog", "ratings", "tags"))
    sinks.write_genre_report(reports.genre_ranking(catalog, stats, threshold), f"{output}/{report_job.QUERY1}", fmt)
    sinks.write_year_report(
        reports.top_movies_per_year(catalog, stats, tags, n, ties), f"{output}/{report_job.QUERY2}", fmt
    )
    return report_job.read_reports(spark, output)


def refresh_reports_with_export(spark: SparkSession, store: str) -> DataFrame:
    """Both reports over a store's history and its newer exports together, from
    totals of the history to which the exports are added; totals and reports go to
    a fresh folder under the shared folder."""
    root = workspace.new_run_folder(spark, "refresh_reports")
    start_totals(tables.catalog(spark, store), tables.ratings(spark, store), tables.tags(spark, store), root)
    apply_exports(
        tables.catalog_lines(spark, store), tables.rating_lines(spark, store), tables.tag_lines(spark, store), root
    )
    return write_reports(spark, root, f"{root}/reports")
