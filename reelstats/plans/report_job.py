"""The whole batch job: parse the three CSV exports, compute both reports,
write them as files.

``run_reports`` computes the per-movie, per-year rating stats once, keeps
them persisted while both reports are planned and written, and so scans the
ratings input once. ``run_staged_reports`` runs the same computation as a
chain of saved stages that later stages read back, which lets users inspect
intermediate tables and lets a stopped run resume from the stages it
finished.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.aggregates import activity, average_ratings, qualified_movies
from reelstats.operators.aggregates import rating_stats as stats_of
from reelstats.operators.aggregates import tag_counts
from reelstats.operators.catalog import movie_genres
from reelstats.operators.joins import semi_join
from reelstats.operators.ranking import CUT, KEEP
from reelstats.plans import reports
from reelstats.sources import exports, sinks, tables, workspace

QUERY1 = "query1"
QUERY2 = "query2"


def _parsed(movie_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame, tz: str):
    catalog = exports.ingest_movies(movie_lines).select("movie_id", "title", "genres")
    ratings = exports.ingest_ratings(rating_lines, tz).select("movie_id", "year", "rating")
    tags = exports.ingest_tags(tag_lines, tz).select("movie_id", "year")
    return catalog, ratings, tags


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """report, line_no, value of the two report files under ``output``."""
    return sinks.read_report(spark, f"{output}/{QUERY1}", QUERY1).unionByName(
        sinks.read_report(spark, f"{output}/{QUERY2}", QUERY2)
    )


def run_reports(
    spark: SparkSession,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    tag_lines: DataFrame,
    output: str,
    threshold: float = reports.DEFAULT_THRESHOLD,
    n: int = reports.DEFAULT_N,
    ties: str = KEEP,
    tz: str = "UTC",
    fmt: str = sinks.JSON,
) -> DataFrame:
    """Write ``output/query1`` (genre ranking) and ``output/query2`` (top
    movies per year), each one ordered file, and return their lines.

    Malformed input lines are dropped. Earlier output at those paths is
    replaced.
    """
    catalog, ratings, tags = _parsed(movie_lines, rating_lines, tag_lines, tz)
    stats = stats_of(ratings).persist()
    try:
        ranking = reports.genre_ranking(catalog, stats, threshold)
        top = reports.top_movies_per_year(catalog, stats, tag_counts(tags), n, ties)
        sinks.write_genre_report(ranking, f"{output}/{QUERY1}", fmt)
        sinks.write_year_report(top, f"{output}/{QUERY2}", fmt)
    finally:
        stats.unpersist()
    return read_reports(spark, output)


def _store_lines(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.catalog_lines(spark, store),
        tables.rating_lines(spark, store),
        tables.tag_lines(spark, store),
    )


def run_reports_json(spark: SparkSession, store: str) -> DataFrame:
    """Both reports as JSON Lines (ties kept) from a store's export lines,
    written to a fresh folder under the session's shared folder."""
    output = workspace.new_run_folder(spark, "run_reports")
    return run_reports(spark, *_store_lines(spark, store), output)


def run_reports_delimited(spark: SparkSession, store: str) -> DataFrame:
    """Both reports as tab-separated lines, yearly lists cut at N."""
    output = workspace.new_run_folder(spark, "run_reports_delimited")
    return run_reports(
        spark, *_store_lines(spark, store), output, ties=CUT, fmt=sinks.DELIMITED
    )


def run_reports_tuples(spark: SparkSession, store: str) -> DataFrame:
    """Both reports as tuple-style lines, yearly lists cut at N."""
    output = workspace.new_run_folder(spark, "run_reports_tuples")
    return run_reports(spark, *_store_lines(spark, store), output, ties=CUT, fmt=sinks.TUPLES)


# The saved stages, in order.
STAGES = ("rating_stats", "averages", "qualified_genres", "activity", "top_cut", "titled")

_MARKER_SCHEMA = "run STRING, made_from STRING"


def _marker(path: str) -> str:
    return f"{path}._complete"


def stage_complete(spark: SparkSession, path: str) -> bool:
    """A stage is complete once its marker, written after its rows, holds a row."""
    return _read_marker(spark, path) is not None


def _read_marker(spark: SparkSession, path: str) -> Row | None:
    try:
        return spark.read.schema(_MARKER_SCHEMA).json(_marker(path)).first()
    except AnalysisException:
        return None


def _write_marker(spark: SparkSession, path: str, rows: list[tuple[str, str]]) -> None:
    spark.createDataFrame(rows, _MARKER_SCHEMA).coalesce(1).write.mode("overwrite").json(
        _marker(path)
    )


def clear_marker(spark: SparkSession, path: str) -> None:
    """Make a saved stage count as unfinished."""
    _write_marker(spark, path, [])


class StageChain:
    """Saves stages under ``root`` and reads them back.

    The marker of a complete stage records its settings and which builds of
    other stages it was made from. With ``resume``, a complete stage is reused
    while both are unchanged, and rebuilt otherwise. A stage is rebuilt by
    first clearing its marker, then overwriting its rows, then setting the
    marker, so a stop at any point never leaves a partial stage marked complete.
    """

    def __init__(self, spark: SparkSession, root: str, resume: bool) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.resume = resume
        self.rebuilt: list[str] = []
        self._runs: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/stages/{name}"

    def stage(
        self, name: str, build: Callable[[], DataFrame], after: tuple[str, ...] = (), **settings: object
    ) -> DataFrame:
        """The rows of stage ``name``, which ``build`` makes from the stages
        ``after`` and ``settings``."""
        path = self.path(name)
        made_from = repr(([self._runs[stage] for stage in after], sorted(settings.items())))
        marker = _read_marker(self.spark, path) if self.resume else None
        if marker is not None and marker.made_from == made_from:
            self._runs[name] = marker.run
        else:
            self._runs[name] = uuid.uuid4().hex
            clear_marker(self.spark, path)
            build().write.mode("overwrite").parquet(path)
            _write_marker(self.spark, path, [(self._runs[name], made_from)])
            self.rebuilt.append(name)
        return self.spark.read.parquet(path)


def content_mark(lines: DataFrame) -> str:
    """A mark of what export lines say, whatever their order and file names: it
    changes when a line is added, removed or altered."""
    line = F.xxhash64("value")
    marks = lines.agg(F.count("*"), F.bit_xor(line), F.sum(line.cast("decimal(38,0)"))).first()
    return " ".join(map(str, marks))


def run_staged_reports(
    spark: SparkSession,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    tag_lines: DataFrame,
    output: str,
    threshold: float = reports.DEFAULT_THRESHOLD,
    n: int = reports.DEFAULT_N,
    tz: str = "UTC",
    resume: bool = False,
    ties: str = CUT,
    fmt: str = sinks.DELIMITED,
) -> DataFrame:
    """Run both reports as a chain of saved stages under ``output/stages`` and
    return the report lines.

    Stages: rating stats; averages; qualified genre rows; activity (read
    from the saved rating stats); the cut top list; the titled list. A
    failing stage raises, stopping the chain there. ``resume`` reuses the
    stages of an earlier run as far as neither the other arguments nor the
    export lines behind a stage have changed.
    """
    catalog, ratings, tags = _parsed(movie_lines, rating_lines, tag_lines, tz)
    movies_read, ratings_read, tags_read = map(content_mark, (movie_lines, rating_lines, tag_lines))
    chain = StageChain(spark, output, resume)

    stats = chain.stage("rating_stats", lambda: stats_of(ratings), tz=tz, lines=ratings_read)
    averages = chain.stage(
        "averages",
        lambda: average_ratings(stats).select("movie_id", "avg_rating"),
        after=("rating_stats",),
    )
    qualified = chain.stage(
        "qualified_genres",
        lambda: movie_genres(semi_join(catalog, qualified_movies(averages, threshold))),
        after=("averages",),
        threshold=float(threshold),
        lines=movies_read,
    )
    act = chain.stage(
        "activity",
        lambda: activity(stats, tag_counts(tags)).select("movie_id", "year", "tot"),
        after=("rating_stats",),
        tz=tz,
        lines=tags_read,
    )
    top = chain.stage(
        "top_cut",
        lambda: reports.top_n_rows(act, n, ties).select("year", "movie_id", "tot"),
        after=("activity",),
        n=n,
        ties=ties,
    )
    titled = chain.stage(
        "titled",
        lambda: reports.titled_entries(top, catalog).select("year", "title", "tot"),
        after=("top_cut",),
        lines=movies_read,
    )

    sinks.write_genre_report(reports.rank_genres(qualified), f"{output}/{QUERY1}", fmt)
    sinks.write_year_report(reports.nest_by_year(titled), f"{output}/{QUERY2}", fmt)
    return read_reports(spark, output)


def staged_report_chain(spark: SparkSession, store: str) -> DataFrame:
    """The staged job over a store's export lines, in a fresh folder."""
    output = workspace.new_run_folder(spark, "staged_report_chain")
    return run_staged_reports(spark, *_store_lines(spark, store), output)


def rerun_reports_with_options(
    spark: SparkSession,
    store: str,
    threshold: float = 4.0,
    n: int = 5,
    ties: str = KEEP,
    fmt: str = sinks.JSON,
) -> DataFrame:
    """The staged job over a store's export lines, and then again in the same
    folder with other options. Returns the lines of the second run, which reuses
    what the options leave as it was."""
    output = workspace.new_run_folder(spark, "rerun_reports")
    lines = _store_lines(spark, store)
    run_staged_reports(spark, *lines, output)
    return run_staged_reports(spark, *lines, output, threshold, n, resume=True, ties=ties, fmt=fmt)


def stage_rows(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read back one saved stage of a staged run."""
    return spark.read.parquet(f"{output.rstrip('/')}/stages/{name}")


__all__ = [
    "STAGES",
    "StageChain",
    "clear_marker",
    "content_mark",
    "read_reports",
    "rerun_reports_with_options",
    "run_reports",
    "run_reports_delimited",
    "run_reports_json",
    "run_reports_tuples",
    "run_staged_reports",
    "stage_complete",
    "stage_rows",
    "staged_report_chain",
]
