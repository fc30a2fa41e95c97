"""Groups of near-duplicate documents.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; a group is everything reachable over links.

1. One pass over the texts gives each document its set size, a digest of the
   set and a similarity sketch: in round after round every shingle is thrown
   into one hashed bin, later rounds fill only bins still empty, and a last
   series of rounds visits each bin in turn, so every coordinate fills. Two
   sketches agree in a coordinate with probability equal to the similarity.
2. Documents with equal sets are one class, named by its smallest id. Only
   class representatives go on.
3. Coordinates are cut into bands; representatives that share a band are
   candidates. Each is first compared with two pivots of its bucket (the
   smallest id and a random member), which joins most of a large group with a
   number of comparisons linear in its size. What then still shares a bucket
   across two groups is compared by a bitmap of the sets and a few bits of the
   sketches, and every pair that these do not rule out is a candidate too.
4. Every candidate is confirmed on the full shingle sets of both texts.

With 40 bands of 5 coordinates a pair at similarity 0.75 shares a band with
probability 0.99998, and more above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelstats.llm.shingles import mix, shingle_set
from reelstats.operators.components import component_roots
from reelstats.sources import tables, workspace

BANDS, ROWS = 40, 5
PERCENT = 75
# Rows of a band that are compared in one part.
PART_ROWS = 10_000
# Low bits of every coordinate that are kept to compare sketches at a glance, and
# how many of them may differ: at similarity 0.75 about 50 of the 400 do, and 86
# is more than four standard deviations above that.
_GLANCE_BITS, _GLANCE_MOST = 2, 86
_GLANCE = [f"glance{i}" for i in range(-(-_GLANCE_BITS * BANDS * ROWS // 64))]
# For each of 512 cells, whether an odd number of shingles falls there. Two sets
# differ in at least as many shingles as their cells do, so this rules out pairs
# without error. It is sharp for texts of up to some hundred words; the glance
# serves for longer ones.
_PARITY = [f"parity{i}" for i in range(8)]
_BITS = [*_GLANCE, *_PARITY]
_SIGNATURE = pa.schema(
    {"doc_id": pa.int64(), "n_shingles": pa.int64(), "digest": pa.binary(), "bands": pa.list_(pa.int64())}
    | dict.fromkeys(_BITS, pa.int64())
)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(shingles: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """``bins`` coordinates of a non-empty set of 64-bit hashes. A coordinate
    holds the round that filled it and the smallest hash thrown there."""
    filled = np.full(bins, _EMPTY)
    start = 0
    while start < 2 * bins and (filled == _EMPTY).any():
        # Small sets need many rounds: take several at once.
        rounds = np.arange(start, min(2 * bins, start + 1 + 4 * bins // len(shingles)), dtype=np.uint64)
        thrown = mix(shingles[None, :] ^ mix(rounds + np.uint64(1))[:, None])
        place = np.where(rounds[:, None] < bins, thrown % np.uint64(bins), rounds[:, None] % np.uint64(bins))
        value = (rounds[:, None] << np.uint64(48)) | (mix(thrown) >> np.uint64(16))
        np.minimum.at(filled, place.astype(np.int64).ravel(), value.ravel())
        start += len(rounds)
    return filled


def band_keys(coordinates: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band of coordinates."""
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in coordinates.reshape(bands, -1).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def glance(coordinates: np.ndarray) -> list[int]:
    """The low bits of all coordinates, packed into 64-bit numbers."""
    low = (mix(coordinates)[:, None] >> np.arange(_GLANCE_BITS, dtype=np.uint64)) & np.uint64(1)
    bits = np.zeros(64 * len(_GLANCE), np.uint8)
    bits[: low.size] = low.ravel()
    return np.packbits(bits).view(np.int64).tolist()


def parity(shingles: np.ndarray) -> list[int]:
    """For each cell, whether an odd number of shingles falls there, packed into
    64-bit numbers."""
    cells = 64 * len(_PARITY)
    counts = np.bincount((shingles % np.uint64(cells)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).tolist()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            found = shingle_set(text.as_py())
            if len(found):
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                coordinates = sketch(found)
                rows.append((len(found), digest, band_keys(coordinates), *glance(coordinates), *parity(found)))
            else:
                rows.append((0, None, None, *[0] * len(_BITS)))
        columns = [batch.column("doc_id"), *(zip(*rows, strict=True) if rows else [()] * (3 + len(_BITS)))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, _SIGNATURE, strict=True)], schema=_SIGNATURE
        )


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs whose full sets are similar enough. Rows come grouped by
    ``b``, so its set is kept from one row to the next."""
    last, kept = None, None
    for batch in batches:
        good = []
        for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"], strict=True):
            if b != last:
                last, kept = b, shingle_set(text_b)
            one = shingle_set(text_a)
            common = len(np.intersect1d(one, kept, assume_unique=True))
            good.append(100 * common >= PERCENT * (len(one) + len(kept) - common))
        yield batch.loc[np.array(good, bool), ["a", "b"]]


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) that hold on the full texts."""
    full = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return full.mapInPandas(_similar, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every document.

    ``component_id`` is the smallest doc_id of the document's group and
    ``kept`` marks that document. A null or blank text has no shingles, is
    linked with nothing and kept. Repeated rows of a doc_id are returned as
    often as they come, all in one group; if their texts differ, only one of
    the texts is compared with those of other documents. Rows with a null doc_id are returned as kept with a
    null group. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    run = workspace.new_run_folder(spark, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    texts.mapInArrow(_signatures, from_arrow_schema(_SIGNATURE)).write.parquet(f"{run}/signatures")
    signed = spark.read.parquet(f"{run}/signatures")

    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    signed.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id").distinct().write.parquet(
        f"{run}/classes"
    )
    members = spark.read.parquet(f"{run}/classes")
    # One row per representative and band that it shares with another one.
    keys = (
        signed.join(members.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "n_shingles", F.explode("bands").alias("band"))
        .dropDuplicates(["doc_id", "band"])
    )
    buckets = keys.groupBy("band").agg(
        F.count("*").alias("_size"),
        F.min("doc_id").alias("_first"),
        F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("_random"),
    ).where("_size > 1").drop("_size")
    keys.join(buckets, "band").write.parquet(f"{run}/shared")
    shared = spark.read.parquet(f"{run}/shared")

    # The texts that any comparison may need, once each.
    texts.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).write.parquet(
        f"{run}/texts"
    )
    needed = spark.read.parquet(f"{run}/texts")

    pivots = shared.select(
        F.col("doc_id").alias("a"), F.explode(F.array("_first", "_random")).alias("b")
    ).where("a != b").distinct()
    _confirmed(pivots, needed).write.parquet(f"{run}/links/step=1")
    links = spark.read.parquet(f"{run}/links/step=1")
    groups = _labels(shared.select("doc_id").distinct(), links)

    # Buckets that still hold several groups: compare across the groups.
    labelled = shared.select("band", "doc_id", "n_shingles").join(groups, "doc_id")
    mixed = labelled.groupBy("band").agg(
        F.min("group").alias("_low"), F.max("group").alias("_high")
    ).where("_low < _high").select("band")
    bits = signed.select("doc_id", *_BITS).dropDuplicates(["doc_id"])
    outsiders, rows = _sides(labelled.join(mixed, "band").join(bits, "doc_id"))
    across = (
        outsiders.join(rows, ["band", "part"])
        .where("group_b = largest OR group_a < group_b")
        .where(f"100 * least(n_shingles_a, n_shingles_b) >= {PERCENT} * greatest(n_shingles_a, n_shingles_b)")
        .where(f"{100 + PERCENT} * ({_differing(_PARITY)}) <= {100 - PERCENT} * (n_shingles_a + n_shingles_b)")
        .where(f"{_differing(_GLANCE)} <= {_GLANCE_MOST}")
        .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b"))
        .distinct()
        .join(pivots.unionByName(pivots.select(F.col("b").alias("a"), F.col("a").alias("b"))), ["a", "b"], "left_anti")
    )
    _confirmed(across, needed).write.parquet(f"{run}/links/step=2")
    every = links.unionByName(spark.read.parquet(f"{run}/links/step=2"))

    roots = component_roots(every, "a", "b").select(F.col("node").alias("class_id"), "component")
    group = members.join(roots, "class_id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "class_id")).alias("_group")
    )
    return (
        signed.select("doc_id", "n_shingles")
        .join(group, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("_group", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _sides(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the comparison across the groups of each band: the rows
    outside the band's largest group, and all rows. So a large group is compared
    with the outsiders only, not with itself. Bands of more than PART_ROWS rows
    are dealt over several parts, each with all outsiders."""
    bands = (
        keys.groupBy("band", "group").agg(F.count("*").alias("n"))
        .groupBy("band").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.sum("n").alias("n"))
        .select("band", "largest", F.expr(f"CAST(1 + n DIV {PART_ROWS} AS INT)").alias("parts"))
    )
    dealt = keys.join(bands, "band")

    def side(rows: DataFrame, part: Column, name: str, *more: str) -> DataFrame:
        columns = (F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "n_shingles", "group", *_BITS))
        return rows.select("band", part.alias("part"), *columns, *more)

    return (
        side(dealt.where("group != largest"), F.explode(F.expr("sequence(0, parts - 1)")), "a", "largest"),
        side(dealt, F.expr("CAST(pmod(xxhash64(doc_id), parts) AS INT)"), "b"),
    )


def _differing(columns: list[str]) -> str:
    """SQL for the number of bits in which the two sides of a pair differ."""
    return " + ".join(f"bit_count({c}_a ^ {c}_b)" for c in columns)


def _labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id, group for every node, alone or linked."""
    roots = component_roots(links, "a", "b").select(F.col("node").alias("doc_id"), "component")
    return nodes.join(roots, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("group"))


def document_groups(spark: SparkSession, store: str) -> DataFrame:
    """The near-duplicate groups of a store's documents."""
    return near_duplicate_groups(tables.read_table(spark, store, "documents"))
