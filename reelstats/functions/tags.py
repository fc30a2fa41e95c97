"""Tag normalisation: Unicode NFC, default lower-case mapping, white space
trimmed and inner runs collapsed to one space.

Spark has no built-in Unicode normalisation, so non-ASCII tags go through a
vectorised pandas UDF. ASCII tags, the usual case, never leave the JVM: NFC
does not change ASCII text and its lower-case mapping is the ASCII one. The
split is done with two filtered branches rather than a conditional, because
Spark evaluates a Python UDF on every input row of the operator that holds
it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelstats.functions.columns import as_column
from reelstats.functions.text import normalized_tag_ascii

ASCII_ONLY = r"^[\x00-\x7F]*\z"


def normalize_tag_text(text: str | None) -> str | None:
    """The normalised form of one tag (None stays None)."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def _normalize_tags_udf(col: Column) -> Column:
    # Built on first use, since declaring a pandas UDF needs an active
    # session. The function is nested and self-contained so that it is
    # shipped to the Python workers by value and runs there without this
    # package being installed.
    def normalize_series(tags: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text: str) -> str:
            return " ".join(ud.normalize("NFC", text).lower().split())

        return tags.map(one, na_action="ignore")

    return pandas_udf(normalize_series, "string")(col)


def is_ascii(col: Column | str) -> Column:
    c = as_column(col)
    return c.isNull() | c.rlike(ASCII_ONLY)


def with_normalized_tag(df: DataFrame, source: str = "tag", target: str = "tag") -> DataFrame:
    """Add (or replace) ``target`` with the normalised ``source`` tag.

    Null tags and tags that normalise to the empty string come out null.
    """
    ascii_rows = df.where(is_ascii(source)).withColumn(
        target, normalized_tag_ascii(source)
    )
    other_rows = df.where(~is_ascii(source)).withColumn(
        target, _normalize_tags_udf(F.col(source))
    )
    both = ascii_rows.unionByName(other_rows)
    return both.withColumn(target, F.when(F.col(target) != "", F.col(target)))
