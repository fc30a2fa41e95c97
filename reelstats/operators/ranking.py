"""Ranking and top-N within groups.

Top-N filters compare the rank with a literal, which lets Spark plan a
``WindowGroupLimit`` before the shuffle: each task keeps only its local
top N (plus ties) of every group, so the exchange carries N rows per group
per task rather than the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP = "keep"
CUT = "cut"


def rank_within(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Add ``rank``: 1 + the number of rows in the group ordered before it;
    ties share a rank and leave a gap."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w))


def rank_by_counting(
    df: DataFrame, partition_by: Sequence[str], value: str, name: str = "rank"
) -> DataFrame:
    """Add ``rank`` = 1 + the number of rows in the group with a greater
    ``value`` (descending rank, ties share a rank, gaps follow), without a
    window over the whole group.

    Rows are tallied per (group, value); a window runs over each group's
    distinct values only (a short list), and the ranks are joined back on
    (group, value). Adaptive execution splits a (group, value) key that
    holds many rows, so a huge group never sits in one task. ``value`` must
    not be null.
    """
    keys = list(partition_by)
    tallies = df.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    greater = Window.partitionBy(*keys).orderBy(F.desc(value)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = tallies.select(
        *keys, value, (F.coalesce(F.sum("_n").over(greater), F.lit(0)) + 1).cast("int").alias(name)
    )
    return df.join(ranks, [*keys, value])


def top_n(
    df: DataFrame,
    n: int,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    ties: str = KEEP,
    tie_breakers: Sequence[Column] = (),
    name: str = "rank",
) -> DataFrame:
    """Keep the best ``n`` rows of each group.

    ``ties="keep"`` keeps every row whose rank is at most ``n``, so a group can
    have more than ``n`` rows. ``ties="cut"`` keeps exactly the first ``n`` in
    the order extended by ``tie_breakers``.
    """
    if ties == KEEP:
        ranked = rank_within(df, partition_by, order_by, name)
    elif ties == CUT:
        w = Window.partitionBy(*partition_by).orderBy(*order_by, *tie_breakers)
        ranked = df.withColumn(name, F.row_number().over(w))
    else:
        raise ValueError(f"ties must be '{KEEP}' or '{CUT}', not {ties!r}")
    return ranked.where(F.col(name) <= F.lit(int(n)))
