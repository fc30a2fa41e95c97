"""Connected components of a graph too large for one machine.

Two steps alternate until the links stop changing: every node's larger
neighbours are linked to the smallest node it knows, then every node's smaller
neighbours are. Each pass shortens chains by a constant factor, so the number
of passes grows with the logarithm of the longest chain, and the links end as
one star per component, centred on its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.sources import workspace


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder."""
    workspace.shared_folder(df.sparkSession)
    df.persist()
    copy = df.checkpoint()
    df.unpersist()
    return copy


def _to_smallest(links: DataFrame, near: str, far: str) -> DataFrame:
    """Links (``far`` value, smallest of the near node and all its far nodes)."""
    smallest = links.groupBy(near).agg(F.min(far).alias("_least")).select(
        near, F.least(near, "_least").alias("_root")
    )
    return links.join(smallest, near)


def _pass(links: DataFrame) -> DataFrame:
    """One pass over links (high, low) with high > low."""
    both = links.unionByName(
        links.select(F.col("low").alias("high"), F.col("high").alias("low"))
    )
    large = (
        _to_smallest(both, "high", "low")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.col("_root").alias("low"))
        .distinct()
    )
    rooted = _to_smallest(large, "high", "low")
    return (
        rooted.select(F.explode(F.array("high", "low")).alias("high"), F.col("_root").alias("low"))
        .where(F.col("high") > F.col("low"))
        .distinct()
    )


def component_roots(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """node, component for every node with a link to another node: the
    smallest node that can be reached from it. ``edges`` may repeat links,
    hold either direction, nulls and self-links; nodes without another
    neighbour are absent from the result. Runs until the links are stable."""
    links = saved(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    mark = _mark(links)
    while mark[0]:
        links = saved(_pass(links))
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _mark(links: DataFrame) -> tuple:
    """A fingerprint of the set of links, equal only when nothing changed."""
    return tuple(
        links.agg(
            F.count("*"),
            F.bit_xor(F.xxhash64("high", "low")),
            F.sum(F.xxhash64("low", "high").cast("decimal(38,0)")),
        ).first()
    )
