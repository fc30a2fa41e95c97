"""Joins on the movie id.

Fact tables (ratings, tags) are large and a few movies hold a large share of
their rows, so jobs aggregate facts per movie *before* joining them to the
catalog wherever the result allows it. Joins are left to Spark's planner:
it broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution, also
switches to a broadcast or splits skewed partitions using the sizes seen at
run time. ``lookup`` adds an explicit broadcast only after counting the
dimension rows against a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows up to which ``lookup`` broadcasts without asking the planner.
DEFAULT_BROADCAST_ROWS = 2_000_000


def semi_join(df: DataFrame, keys: DataFrame, on: str = "movie_id") -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``; duplicates of ``df`` kept."""
    return df.join(keys.select(on), on, "left_semi")


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    columns: Sequence[str],
    on: str = "movie_id",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join that adds ``columns`` of ``dimension`` to ``df``.

    Unknown ids drop out and duplicate dimension ids give one row each. The
    dimension is broadcast only if it holds at most ``max_broadcast_rows``
    rows (counted first, one small job); beyond that the planner's join is
    used, with adaptive execution splitting skewed partitions. Use it for
    dimensions that are cheap to count, such as tables derived from the
    catalog, not for aggregates of the facts themselves.
    """
    dim = dimension.select(on, *columns)
    if dim.count() <= max_broadcast_rows:
        dim = F.broadcast(dim)
    return df.join(dim, on, "inner")
