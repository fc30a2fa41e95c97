"""Expressions over catalog titles and genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.columns import as_column
from reelstats.functions.text import QUOTE_AWARE_PIPE, WHITESPACE_CLASS, split_quoted

# The genres value a catalog row carries when it lists no genre at all.
NO_GENRES_MARKER = "(no genres listed)"

# A trimmed title ending in a four-digit year in parentheses.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)$"

# White space trimmed before looking for the release year.
_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def genre_tokens(genres: Column | str) -> Column:
    """Split a genres string at '|' outside double quotes.

    Tokens are kept exactly: case-sensitive, untrimmed, with empty and
    repeated tokens.
    """
    return split_quoted(genres, QUOTE_AWARE_PIPE, "|")


def has_listed_genres(title: Column | str, genres: Column | str) -> Column:
    """Catalog rows that take part in genre statistics: title and genres
    present and genres other than the no-genre marker."""
    t, g = as_column(title), as_column(genres)
    return t.isNotNull() & g.isNotNull() & (g != F.lit(NO_GENRES_MARKER))


def release_year(title: Column | str) -> Column:
    """The year in the final parentheses of a title, or null.

    Leading and trailing white space is trimmed first; only a title that ends
    in '(' + four ASCII digits + ')' has a release year.
    """
    trimmed = F.regexp_replace(as_column(title), _WHITESPACE, "")
    year = F.regexp_extract(trimmed, RELEASE_YEAR_PATTERN, 1)
    return F.when(year != "", year.cast("int"))
