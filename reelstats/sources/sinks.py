"""Writing reports as single ordered text files, and reading them back.

A report is small (one line per genre, or per year), so each is written as
one file: the rows are sorted by Spark and the sorted partitions are
concatenated by ``coalesce(1)``, which keeps their order. Writes replace any
earlier output at the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

JSON = "json"
DELIMITED = "delimited"
TUPLES = "tuples"
FORMATS = (JSON, DELIMITED, TUPLES)


def genre_lines(ranking: DataFrame, fmt: str) -> DataFrame:
    """Text lines of the genre ranking: ``value`` plus its sort keys."""
    if fmt == JSON:
        value = F.to_json(F.struct("genre", "num"))
    elif fmt == DELIMITED:
        value = F.concat_ws("\t", F.col("genre"), F.col("num").cast("string"))
    elif fmt == TUPLES:
        value = F.format_string("(%s,%d)", F.col("genre"), F.col("num"))
    else:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    return ranking.select(value.alias("value"), "num", "genre")


def _entries(fmt: str) -> Column:
    if fmt == DELIMITED:
        rendered = F.transform(
            "movies", lambda e: F.concat(e["title"], F.lit("|"), e["tot"].cast("string"))
        )
        return F.array_join(rendered, "//")
    rendered = F.transform(
        "movies",
        lambda e: F.concat(F.lit("("), e["title"], F.lit(","), e["tot"].cast("string"), F.lit(")")),
    )
    return F.array_join(rendered, ", ")


def year_lines(top: DataFrame, fmt: str) -> DataFrame:
    """Text lines of the yearly top lists: ``value`` plus ``year``."""
    if fmt == JSON:
        value = F.to_json(F.struct("year", "movies"))
    elif fmt == DELIMITED:
        value = F.concat(F.col("year").cast("string"), F.lit("\t"), _entries(fmt))
    elif fmt == TUPLES:
        value = F.concat(
            F.lit("("), F.col("year").cast("string"), F.lit(",List("), _entries(fmt), F.lit("))")
        )
    else:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    return top.select(value.alias("value"), "year")


def write_ordered_text(lines: DataFrame, order: list[Column], path: str) -> None:
    """Write ``lines.value`` as one text file at ``path`` in ``order``."""
    (
        lines.orderBy(*order)
        .select("value")
        .coalesce(1)
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def write_genre_report(ranking: DataFrame, path: str, fmt: str = JSON) -> None:
    write_ordered_text(genre_lines(ranking, fmt), [F.desc("num"), F.asc("genre")], path)


def write_year_report(top: DataFrame, path: str, fmt: str = JSON) -> None:
    write_ordered_text(year_lines(top, fmt), [F.asc("year")], path)


def read_report(spark: SparkSession, path: str, report: str) -> DataFrame:
    """The lines of a single-file report: report, line_no (from 1), value."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("_pos"), "value"
    )
    w = Window.orderBy("_pos")
    return raw.select(
        F.lit(report).alias("report"),
        F.row_number().over(w).alias("line_no"),
        "value",
    )
