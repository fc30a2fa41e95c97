"""Ingest jobs for CSV export lines.

Export files arrive as raw lines (``file``, ``line_no``, ``value``). Each
ingest job splits a line into quote-aware fields, trims them and types the
ones it needs; a line whose required fields do not parse, the header
included, is dropped without failing the job. The same parse also yields the
dropped lines, so a load can be audited (quarantine, per-file counts).

The parse is a single projection of built-in expressions: no Python runs per
line and nothing shuffles, so an ingest scales with the number of input
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import (
    csv_fields,
    field,
    parse_double,
    parse_long,
    strip_outer_quotes,
)
from reelstats.functions.time import event_year

MOVIES = "movies"
RATINGS = "ratings"
TAGS = "tags"

INGEST_SCHEMAS = {
    MOVIES: "file STRING, line_no BIGINT, movie_id BIGINT, title STRING, genres STRING",
    RATINGS: "file STRING, line_no BIGINT, movie_id BIGINT, year INT, rating DOUBLE",
    TAGS: "file STRING, line_no BIGINT, movie_id BIGINT, year INT",
}

_OK = "_parsed"


def split_fields(lines: DataFrame) -> DataFrame:
    """One row per line: ``file``, ``line_no``, ``fields`` (quotes kept)."""
    return lines.select("file", "line_no", csv_fields("value").alias("fields"))


def _spread(lines: DataFrame) -> DataFrame:
    """Spread lines over the cluster when the input arrives as fewer splits
    than there are cores (e.g. one large row group); a large input already
    has enough splits and is left as it is."""
    if lines.isStreaming:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def _typed(parsed: DataFrame, source: str, tz: str) -> DataFrame:
    """Add the typed columns and the ``_parsed`` flag.

    The work is laid out in layers (fields, trimmed texts, typed values,
    flag) so that each expression is computed once per line: Spark keeps a
    layer separate when a costly column of it is used more than once.
    """
    f = F.col("_fields")
    keep = ["file", "line_no", "value"]
    if source == MOVIES:
        texts = parsed.select(
            *keep, F.size(f).alias("_n"), field(f, 0).alias("_id"),
            field(f, 1).alias("_title"), field(f, 2).alias("genres"),
        )
        typed = texts.select(
            *keep, "_n", parse_long("_id").alias("movie_id"),
            strip_outer_quotes("_title").alias("title"), "genres",
        )
        return typed.select(
            *keep, "movie_id", "title", "genres",
            ((F.col("_n") >= 3) & F.col("movie_id").isNotNull()).alias(_OK),
        )
    texts = parsed.select(
        *keep, F.size(f).alias("_n"), field(f, 0).alias("_user"), field(f, 1).alias("_movie"),
        field(f, 2).alias("_rating"), field(f, 3).alias("_ts"),
    )
    typed = texts.select(
        *keep, "_n", parse_long("_user").alias("user_id"), parse_long("_movie").alias("movie_id"),
        parse_double("_rating").alias("rating"), parse_long("_ts").alias("ts"),
    )
    dated = typed.withColumn("year", event_year("ts", tz))
    ok = (F.col("_n") >= 4) & F.col("movie_id").isNotNull() & F.col("year").isNotNull()
    if source == RATINGS:
        ok = ok & F.col("rating").isNotNull()
    else:
        dated = dated.drop("rating")
    return dated.withColumn(_OK, ok).drop("_n")


def parse_lines(lines: DataFrame, source: str, tz: str = "UTC") -> DataFrame:
    """Every line with its parsed columns and a ``_parsed`` flag.

    ``source`` is ``"movies"``, ``"ratings"`` or ``"tags"``. The value is kept
    so dropped lines can be quarantined unchanged. Event years are calendar
    years in ``tz``; times outside UTC years 1 to 9999 do not parse.
    """
    if source not in (MOVIES, RATINGS, TAGS):
        raise ValueError(f"unknown export {source!r}")
    parsed = _spread(lines).select(
        "file", "line_no", "value", csv_fields("value").alias("_fields")
    )
    return _typed(parsed, source, tz)


def _where_flag(parsed: DataFrame, keep: bool, names: list[str]) -> DataFrame:
    """Rows whose ``_parsed`` flag equals ``keep``, as the columns ``names``.

    A generator, not a filter: a filter would be pushed below the parse and
    re-evaluate the whole parse inside its condition for every reference.
    """
    flag = F.col(_OK) if keep else ~F.col(_OK)
    rows = F.when(flag, F.array(F.struct(*names))).otherwise(F.array())
    return parsed.select(F.inline(rows))


def _project(parsed: DataFrame, source: str) -> DataFrame:
    names = [c.split()[0] for c in INGEST_SCHEMAS[source].split(",")]
    return _where_flag(parsed, True, names)


def ingest_movies(lines: DataFrame) -> DataFrame:
    """Catalog export lines as typed movie rows.

    Columns: file, line_no, movie_id, title, genres. The title is trimmed and
    loses one leading and one trailing quote; genres is trimmed and keeps its
    quotes.
    """
    return _project(parse_lines(lines, MOVIES), MOVIES)


def ingest_ratings(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rating export lines as typed events with their UTC year.

    Columns: file, line_no, movie_id, year, rating. Ratings are not range
    checked; NaN parses.
    """
    return _project(parse_lines(lines, RATINGS, tz), RATINGS)


def ingest_tags(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Tag export lines as events with their UTC year: file, line_no,
    movie_id, year. The tag text is neither kept nor checked."""
    return _project(parse_lines(lines, TAGS, tz), TAGS)


def rejected_lines(lines: DataFrame, source: str, require_user: bool = False) -> DataFrame:
    """Lines the ingest job for ``source`` drops: source, file, line_no, value.

    With ``require_user``, lines whose user field is not an integer are
    dropped too (as the ratings store needs the user as a key).
    """
    parsed = parse_lines(lines, source)
    if require_user:
        parsed = parsed.withColumn(_OK, F.col(_OK) & F.col("user_id").isNotNull())
    dropped = _where_flag(parsed, False, ["file", "line_no", "value"])
    return dropped.select(F.lit(source).alias("source"), "file", "line_no", "value")


def quarantine_lines(
    movie_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame
) -> DataFrame:
    """Every dropped line of the three exports, tagged with its source."""
    return (
        rejected_lines(movie_lines, MOVIES)
        .unionByName(rejected_lines(rating_lines, RATINGS))
        .unionByName(rejected_lines(tag_lines, TAGS))
    )


def file_summary(lines: DataFrame, source: str) -> DataFrame:
    """Per export file: lines read, kept and dropped by the ingest job."""
    return (
        parse_lines(lines, source)
        .groupBy("file")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col(_OK)).alias("kept"),
        )
        .select(
            F.lit(source).alias("source"),
            "file",
            "lines",
            "kept",
            (F.col("lines") - F.col("kept")).alias("dropped"),
        )
    )


def ingest_file_summary(
    movie_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame
) -> DataFrame:
    return (
        file_summary(movie_lines, MOVIES)
        .unionByName(file_summary(rating_lines, RATINGS))
        .unionByName(file_summary(tag_lines, TAGS))
    )


def rating_events(lines: DataFrame, require_user: bool = False, tz: str = "UTC") -> DataFrame:
    """Parsed rating lines with user, movie, rating and epoch time.

    With ``require_user`` the user field must also be an integer, as the
    rating store needs it as a key.
    """
    names = ["file", "line_no", "user_id", "movie_id", "rating", "ts", "year"]
    parsed = _where_flag(parse_lines(lines, RATINGS, tz), True, names)
    if require_user:
        parsed = parsed.where(F.col("user_id").isNotNull())
    return parsed
