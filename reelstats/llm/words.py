"""Expressions over the words of a text, evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computing the value once."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; a null text
    has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def alphanumeric_words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters; a null
    text has none."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def window_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of every ``width`` consecutive words."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, width))),
    )
