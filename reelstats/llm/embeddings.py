"""Near-duplicate vectors: links between all pairs with a cosine of 0.95 or more.

1. Equal vectors are one class; only one of each class is compared.
2. Vectors are hashed by the side of random planes on which they lie, in several
   tables. Similar vectors agree on all planes of a table often enough that one of
   the tables brings them together; unlike vectors seldom do. The number of planes
   follows the number of vectors, so that a bucket holds a tile of them on average,
   and the number of tables follows from it.
3. Buckets are cut into tiles, and the tiles of a bucket are multiplied pairwise in
   8-bit integers. The rounding error of each vector is known, which bounds the
   cosine from both sides: only pairs whose bounds enclose the threshold are
   computed again in double precision.
4. A pair counts in the first table that brings it together. A tile returns the
   number of links of each vector and enough links to connect what belongs
   together, never all pairs.

The tables find a pair at the threshold with probability 0.9999, and closer pairs
more surely.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.components import component_roots
from reelstats.sources import tables, workspace

THRESHOLD = 0.95
# Vectors in a tile, and the chance that no table brings a pair at the threshold together.
TILE, MISSED = 512, 1e-4
_LEVELS = 127


def planes_and_tables(vectors: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """How many planes each table has, and how many tables there are."""
    planes = min(31, max(1, math.ceil(math.log2(max(2, vectors / TILE)))))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(MISSED) / math.log1p(-together))


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, the step of each vector, and the length of what
    rounding took from it."""
    step = np.abs(units).max(axis=1) / _LEVELS
    codes = np.rint(units / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(units - codes * step[:, None], axis=1)


def links_between(a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD) -> tuple[np.ndarray, int]:
    """For unit vectors ``a`` and ``b``, a table of which pairs have a cosine of at
    least ``threshold``, and how many pairs needed full precision."""
    codes_a, step_a, lost_a = quantised(a)
    codes_b, step_b, lost_b = quantised(b)
    # Sums of products of 8-bit numbers are exact in single precision below 2^24,
    # which is what the processor multiplies fastest; longer vectors take doubles.
    kind = np.float32 if a.shape[1] * _LEVELS**2 < 2**24 else np.float64
    rough = (codes_a.astype(kind) @ codes_b.astype(kind).T) * (step_a[:, None] * step_b)
    # a.b - a'.b' = a'.(b - b') + (a - a').b, where |b| = 1 and |a'| <= 1 + |a - a'|.
    error = (1 + lost_a)[:, None] * lost_b + lost_a[:, None] + 1e-9
    linked = rough - error >= threshold
    i, j = np.nonzero((rough + error >= threshold) & ~linked)
    for start in range(0, len(i), 1 << 16):
        part = slice(start, start + (1 << 16))
        linked[i[part], j[part]] = np.einsum("nd,nd->n", a[i[part]], b[j[part]]) >= threshold
    return linked, len(i)


def _hasher(planes: int, table_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each vector's bucket in every table."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == length))
                flat = rows.column("vector").flatten().to_numpy().reshape(-1, length)
                if length not in normals:
                    # The same planes in every task.
                    normals[length] = np.random.default_rng(length).standard_normal((length, planes * table_count))
                sides = (unit_vectors(flat) @ normals[length] > 0).reshape(len(rows), table_count, planes)
                keys = (sides * (1 << np.arange(planes, dtype=np.int32))).sum(axis=2, dtype=np.int32)
                ends = np.arange(0, keys.size + 1, table_count, dtype=np.int32)
                buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, buckets], names=[*rows.schema.names, "buckets"])

    return hashed


def _tile_links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """node, links, other for the vectors of one pair of tiles: how many vectors
    link to the node here, and one node that it is connected with."""
    table, low, high = int(key[0]), int(key[3]), int(key[4])
    first, second = rows[rows["tile"] == low], rows[rows["tile"] == high]
    units = [unit_vectors(np.stack(side["vector"].to_numpy())) if len(side) else None for side in (first, second)]
    if units[0] is None or units[1] is None:
        return pd.DataFrame({"node": [], "links": [], "other": []})
    linked, _ = links_between(*units)
    if low == high:
        np.fill_diagonal(linked, False)
    i, j = np.nonzero(linked)
    buckets = [np.stack(side["buckets"].to_numpy()) for side in (first, second)]
    # argmax gives the first table in which a pair agrees.
    new = np.zeros(len(i), bool)
    for start in range(0, len(i), 1 << 16):
        part = slice(start, start + (1 << 16))
        new[part] = (buckets[0][i[part]] == buckets[1][j[part]]).argmax(axis=1) == table
    i, j = i[new], j[new]

    ids = [side["node"].to_numpy() for side in (first, second)]
    copies = [side["copies"].to_numpy() for side in (first, second)]
    links = [np.bincount(i, copies[1][j], len(first)), np.bincount(j, copies[0][i], len(second))]
    nodes, places = np.unique(np.concatenate(ids), return_inverse=True)
    root = np.arange(len(nodes))
    a, b = places[i], places[len(first) + j]
    while True:
        # The smallest place known to either end, until all ends agree.
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        if (root == before).all():
            break
    sides = 1 if low == high else 2
    found = pd.DataFrame({"node": np.concatenate(ids[:sides]), "links": np.concatenate(links[:sides]).astype(np.int64)})
    found["other"] = nodes[root[places[: len(found)]]]
    return found[found["links"] > 0]


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id, kept for every row of ``vectors`` (vec_id,
    embedding).

    ``n_links`` counts the other rows with a cosine of at least 0.95,
    ``component_id`` is the smallest vec_id reachable over such links, and
    ``kept`` marks it. Embeddings that are null, empty or all zero, or hold nulls
    or values that are not finite, link with nothing; so do embeddings of
    different lengths. Repeated rows are vectors of their own that link with each
    other. A row without vec_id links with nothing, has no component and is kept.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    run = workspace.new_run_folder(spark, "vectors")
    vector = F.col("embedding")
    usable = (
        F.col("vec_id").isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    equal = [F.when(usable, F.xxhash64(F.lit(seed), vector)).alias(f"digest{seed}") for seed in (1, 2)]
    signed = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"), *equal)
    equal = ["digest1", "digest2"]
    signed.where("digest1 IS NOT NULL").groupBy(*equal).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    ).withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{run}/classes")
    classes = spark.read.parquet(f"{run}/classes")

    planes, table_count = planes_and_tables(classes.count())
    one_each = classes.select("node", "copies", "vector")
    one_each.mapInArrow(
        _hasher(planes, table_count), f"{one_each.schema.simpleString()[7:-1]}, buckets array<int>"
    ).write.parquet(f"{run}/hashed")
    _tile_results(spark.read.parquet(f"{run}/hashed")).write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")

    connected = (
        classes.select(*equal, "node", "first_id", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(component_roots(links, "node", "other"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    named = connected.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = connected.join(named, "component").select(
        *equal, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    return (
        signed.drop("vector").join(found, equal, "left")
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            "component_id",
            F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def _tile_results(hashed: DataFrame) -> DataFrame:
    """node, links, other from every pair of tiles that share a bucket. Vectors that
    are alone in a bucket are not sent there."""
    bucket = ["table", "length", "bucket"]
    keys = (F.size("vector").alias("length"), F.posexplode("buckets").alias("table", "bucket"))
    shared = hashed.select(*keys).groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1").select(
        *bucket, F.expr(f"CAST(1 + size DIV {TILE} AS INT)").alias("tiles")
    )
    placed = (
        hashed.select("*", *keys)
        .join(shared, bucket)
        .withColumn("tile", F.expr("CAST(pmod(xxhash64(node), tiles) AS INT)"))
        .withColumn("met", F.explode(F.expr("sequence(0, tiles - 1)")))
        .withColumns({"low": F.least("tile", "met"), "high": F.greatest("tile", "met")})
    )
    return placed.groupBy(*bucket, "low", "high").applyInPandas(_tile_links, "node bigint, links bigint, other bigint")


def embedding_groups(spark: SparkSession, store: str) -> DataFrame:
    """The near-duplicate groups of a store's embeddings."""
    return near_duplicate_vectors(tables.read_table(spark, store, "embeddings"))
