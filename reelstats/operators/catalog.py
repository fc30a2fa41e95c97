"""Catalog-side steps: genre rows, titles, release years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.catalog import genre_tokens, has_listed_genres, release_year


def listed_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with a title and genres, duplicate ids kept."""
    return catalog.where(F.col("title").isNotNull() & F.col("genres").isNotNull())


def movie_genres(catalog: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per genre token of each catalog row with listed genres.

    Rows with a null title or genres, or the no-genre marker, are left out.
    Tokens are exact; a repeated token or a repeated id gives repeated rows
    unless ``distinct`` asks for distinct (movie_id, genre) pairs.
    """
    pairs = catalog.where(has_listed_genres("title", "genres")).select(
        "movie_id", F.explode(genre_tokens("genres")).alias("genre")
    )
    return pairs.distinct() if distinct else pairs


def titled_movies(catalog: DataFrame) -> DataFrame:
    """(movie_id, title) for every catalog row with a title and genres."""
    return listed_catalog(catalog).select("movie_id", "title")


def release_years(catalog: DataFrame) -> DataFrame:
    """Distinct (movie_id, release_year) pairs from titles that carry one."""
    return (
        catalog.where(F.col("title").isNotNull())
        .select("movie_id", release_year("title").alias("release_year"))
        .where(F.col("release_year").isNotNull())
        .distinct()
    )
